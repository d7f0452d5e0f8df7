-- uses: date_spine, finance_payroll_sweep
SELECT finance_date, ifnull(COLUMNS(* EXCLUDE (finance_date)), 0)
FROM (FROM date_spine LEFT JOIN finance_payroll_sweep USING (finance_date))
