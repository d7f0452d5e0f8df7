-- uses: employee_spells, finance_payroll_sweep
SELECT finance_date, count(employee_id) AS clean_headcount,
       ifnull(sum(annual_salary), 0)::DOUBLE / 365 AS clean_payroll,
       ifnull(active_employee_count, 0) AS published_headcount,
       ifnull(estimated_payroll_expense, 0) AS published_payroll
FROM (SELECT unnest(generate_series(min(hire_date), DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS finance_date
      FROM employee_spells)
LEFT JOIN finance_payroll_sweep USING (finance_date)
LEFT JOIN employee_spells ON finance_date BETWEEN hire_date AND ifnull(end_date, DATE 'infinity')
GROUP BY ALL
