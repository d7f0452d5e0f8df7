-- uses: employee_days
SELECT finance_date, count(DISTINCT employee_id) AS active_employee_count,
       sum(salary)::DOUBLE / 365 AS estimated_payroll_expense
FROM employee_days
GROUP BY ALL
