-- uses: dim_finance
WITH months AS (
    SELECT date_trunc('month', finance_date)::DATE AS finance_month, count(*) AS day_count,
           sum(COLUMNS(['net_revenue', 'total_costs_booked', 'booked_profit', 'estimated_profit'])),
           sum(estimated_payroll_expense) - sum(raw_hr_expense)::DOUBLE AS payroll_gap
    FROM dim_finance
    GROUP BY finance_month
)
SELECT *, booked_profit::DOUBLE / nullif(net_revenue, 0)::DOUBLE AS booked_margin,
       (SELECT sum(booked_profit) FROM months
        WHERE finance_month BETWEEN date_trunc('year', this.finance_month)
          AND this.finance_month) AS profit_year_to_date,
       net_revenue::DOUBLE / (SELECT nullif(net_revenue, 0)::DOUBLE FROM months
                              WHERE finance_month = this.finance_month - INTERVAL 1 YEAR) AS revenue_ratio
FROM months this
