-- uses: date_spine, finance_orders_daily, finance_expenses_daily, finance_payroll_sweep
SELECT *, shipping_cost + tech_tool_expense + warehouse_expense + other_expense + raw_hr_expense AS total_costs_booked,
       (total_costs_booked - raw_hr_expense)::DOUBLE + estimated_payroll_expense AS total_costs_estimated,
       net_revenue - total_costs_booked AS booked_profit,
       net_revenue::DOUBLE - total_costs_estimated AS estimated_profit
FROM (
    SELECT finance_date, ifnull(COLUMNS(* EXCLUDE (finance_date)), 0)
    FROM (FROM date_spine NATURAL LEFT JOIN finance_orders_daily NATURAL LEFT JOIN finance_expenses_daily
          NATURAL LEFT JOIN finance_payroll_sweep)
)
