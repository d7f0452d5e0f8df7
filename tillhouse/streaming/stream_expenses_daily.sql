-- uses: finance_expenses_daily
SELECT * FROM finance_expenses_daily WHERE finance_date IS NOT NULL
