-- uses: dim_finance
SELECT finance_date, total_costs_booked, total_costs_estimated, booked_profit, estimated_profit FROM dim_finance
