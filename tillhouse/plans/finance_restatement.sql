-- uses: dim_finance, dim_finance_as_of_2024_11_30
SELECT finance_date, closed.net_revenue AS closed_net_revenue, dim_finance.net_revenue AS current_net_revenue,
       closed.total_costs_booked AS closed_costs, dim_finance.total_costs_booked AS current_costs,
       dim_finance.booked_profit - closed.booked_profit AS profit_change,
       dim_finance.active_employee_count - closed.active_employee_count AS headcount_change
FROM dim_finance_as_of_2024_11_30 closed JOIN dim_finance USING (finance_date)
WHERE closed_net_revenue <> current_net_revenue OR closed_costs <> current_costs OR headcount_change <> 0
