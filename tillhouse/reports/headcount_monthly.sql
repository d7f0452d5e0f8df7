-- uses: employee_spells
SELECT title, report_month,
       count(*) FILTER (hire_date < report_month
                        AND ifnull(end_date, report_month) >= report_month) AS opening_headcount,
       count(*) FILTER (date_trunc('month', hire_date) = report_month) AS hires,
       count(*) FILTER (date_trunc('month', end_date) = report_month) AS leavers,
       opening_headcount + hires - leavers AS closing_headcount,
       leavers / nullif(opening_headcount + hires, 0) AS attrition_rate
FROM (SELECT title, unnest(generate_series(date_trunc('month', first_hire), DATE '2025-06-01', INTERVAL 1 MONTH))::DATE
                    AS report_month
      FROM (SELECT title, min(hire_date) AS first_hire FROM employee_spells GROUP BY title))
JOIN employee_spells USING (title)
GROUP BY title, report_month
