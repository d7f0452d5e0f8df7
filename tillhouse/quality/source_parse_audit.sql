-- uses: timed_sessions
WITH cells(column_name, text, readable) AS (
    SELECT 'session_at', session_at, session_at_ts IS NOT NULL FROM timed_sessions
    UNION ALL
    SELECT name, text, digits SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+) *'
    FROM (SELECT 'shipping_cost', shipping_cost, shipping_cost FROM web_orders
          UNION ALL SELECT 'tax_rate', tax_rate, tax_rate FROM web_orders
          UNION ALL SELECT 'expense_amount', expense_amount, regexp_replace(expense_amount, '[^0-9.-]', '', 'g')
          FROM gd_expenses) numbers(name, text, digits)
    UNION ALL
    SELECT name, text, text SIMILAR TO ' *\d{4}-\d\d-\d\d *' AND ifnull(year(try_cast(text AS DATE)) > 0, false)
    FROM (SELECT 'hire_date', hire_date FROM gd_hr_joins
          UNION ALL SELECT 'quit_date', quit_date FROM gd_hr_quits) dates(name, text)
), judged AS (
    SELECT *, NOT readable AND trim(text, ' ') <> '' AS unreadable,
           count(*) OVER (PARTITION BY column_name, text) AS copies
    FROM cells
)
SELECT table_name, column_name, count(copies) - count(text) AS null_rows,
       count(*) FILTER (trim(text, ' ') = '') AS blank_rows, count(*) FILTER (readable) AS readable_rows,
       count(*) FILTER (unreadable) AS unreadable_rows,
       first(text ORDER BY copies DESC, text) FILTER (unreadable) AS top_unreadable
FROM (VALUES ('web_sessions', 'session_at'), ('web_orders', 'shipping_cost'), ('web_orders', 'tax_rate'),
             ('gd_expenses', 'expense_amount'), ('gd_hr_joins', 'hire_date'), ('gd_hr_quits', 'quit_date'))
     audited(table_name, column_name)
LEFT JOIN judged USING (column_name)
GROUP BY ALL
