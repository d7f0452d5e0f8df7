SELECT expense_date, expense_type, amount::DECIMAL(10, 2) AS expense_amount
FROM (
    SELECT *, regexp_replace(expense_amount, '[^0-9.-]', '', 'g') AS digits,
           CASE WHEN digits SIMILAR TO '-?(\d+\.?\d*|\.\d+)' THEN try_cast(digits AS DECIMAL(18, 2)) END AS amount
    FROM gd_expenses
)
WHERE trim(expense_type, ' ') <> '' AND abs(amount) < 100000000
