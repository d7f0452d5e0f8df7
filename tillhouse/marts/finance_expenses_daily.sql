-- uses: stg_expenses
SELECT finance_date,
       ifnull(sum(amount) FILTER (kind = 'tech tool'), 0) AS tech_tool_expense,
       ifnull(sum(amount) FILTER (kind = 'warehouse'), 0) AS warehouse_expense,
       ifnull(sum(amount) FILTER (kind = 'other'), 0) AS other_expense,
       ifnull(sum(amount) FILTER (kind = 'hr'), 0) AS raw_hr_expense
FROM (SELECT expense_date AS finance_date, lower(trim(expense_type, ' ')) AS kind, expense_amount AS amount
      FROM stg_expenses)
GROUP BY ALL
