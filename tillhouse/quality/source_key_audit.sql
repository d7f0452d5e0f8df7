WITH keys(table_name, key, lines, variants) AS (
    SELECT 'web_sessions', session_id::VARCHAR, count(*), count(DISTINCT (client_id, session_at, ip, os))
    FROM web_sessions GROUP BY ALL
    UNION ALL
    SELECT 'web_orders', order_id::VARCHAR, count(*),
           count(DISTINCT (session_id, order_at, client_name, payment_method, payment_info, shipping_address,
                           shipping_cost, state, phone, tax_rate))
    FROM web_orders GROUP BY ALL
    UNION ALL
    SELECT 'gd_returns', order_id, count(*), count(DISTINCT (returned_at, is_refunded)) FROM gd_returns GROUP BY ALL
    UNION ALL
    SELECT 'gd_hr_joins', employee_id::VARCHAR, count(*), count(DISTINCT (hire_date, city, title, annual_salary))
    FROM gd_hr_joins GROUP BY ALL
    UNION ALL
    SELECT 'gd_hr_quits', employee_id::VARCHAR, count(*), count(DISTINCT [quit_date]) FROM gd_hr_quits GROUP BY ALL
)
SELECT table_name, ifnull(sum(lines), 0)::BIGINT AS row_count,
       ifnull(sum(lines) FILTER (key IS NULL), 0)::BIGINT AS null_key_rows, count(key) AS distinct_keys,
       count(key) FILTER (lines > 1) AS repeated_keys, count(key) FILTER (variants > 1) AS conflicting_keys,
       ifnull(max(lines) FILTER (key IS NOT NULL), 0) AS max_rows_per_key
FROM unnest(['web_sessions', 'web_orders', 'gd_returns', 'gd_hr_joins', 'gd_hr_quits']) audited(table_name)
LEFT JOIN keys USING (table_name)
GROUP BY ALL
