SELECT branch_number,
       CASE WHEN list_contains(job_roles, 'Manager') THEN 'Manager'
            WHEN list_contains(job_roles, 'Accountant') THEN 'Accountant'
            WHEN list_contains(job_roles, 'CleaningPersonnel') THEN 'Cleaning Personnel'
            ELSE 'Security' END AS job_position,
       gender, count(*) AS employee_count, avg(daily_wage) AS avg_daily_wage
FROM employees
GROUP BY ALL
ORDER BY avg_daily_wage NULLS FIRST
