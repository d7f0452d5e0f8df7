-- uses: finance_orders_daily, finance_expenses_daily, dated_employees
SELECT finance_date, bool_or(kind = 'order') AS has_orders, bool_or(kind = 'expense') AS has_expenses,
       bool_or(kind = 'hire_date') AS has_hires, bool_or(kind = 'quit_date') AS has_quits
FROM (
    SELECT 'order' AS kind, finance_date FROM finance_orders_daily
    UNION SELECT 'expense', finance_date FROM finance_expenses_daily
    UNION SELECT kind, finance_date FROM dated_employees UNPIVOT (finance_date FOR kind IN (hire_date, quit_date))
)
WHERE finance_date IS NOT NULL AND NOT (kind = 'quit_date' AND finance_date > DATE '2025-06-30')
GROUP BY ALL
