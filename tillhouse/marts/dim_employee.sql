SELECT employee_id, hire_date, quit_date, city, annual_salary, title
FROM gd_hr_joins LEFT JOIN gd_hr_quits USING (employee_id)
