-- uses: dated_employees
-- One row for every day through today on which an employee row is active.
SELECT employee_id, city, ifnull(annual_salary, 0) AS salary,
       unnest(generate_series(hire_date, least(quit_date, DATE '2025-06-30'), INTERVAL 1 DAY))::DATE AS finance_date
FROM dated_employees
