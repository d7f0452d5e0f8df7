-- uses: stg_expenses
SELECT *, amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY expense_month), 0)::DOUBLE AS month_share
FROM (
    SELECT date_trunc('month', expense_date)::DATE AS expense_month, kind AS expense_type, count(*) AS line_count,
           sum(expense_amount) AS amount,
           amount - ifnull(sum(expense_amount) FILTER (kind IN ('tech tool', 'warehouse', 'other', 'hr')
                                                       AND expense_date <= DATE '2025-06-30'), 0) AS left_out_amount
    FROM (SELECT *, lower(trim(expense_type, ' ')) AS kind FROM stg_expenses)
    GROUP BY expense_month, kind
)
