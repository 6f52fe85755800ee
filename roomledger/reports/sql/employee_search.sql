SELECT employee_num, first_name || ' ' || coalesce(middle_name || ' ', '') || last_name AS full_name,
       (2019 - year(birth_date) - (strftime(birth_date, '%m%d') > '1115')::INT)::INT AS age,
       branch_number, branch_name,
       CASE WHEN list_contains(job_roles, 'Manager') THEN 'Manager'
            WHEN list_contains(job_roles, 'Accountant') THEN 'Accountant'
            WHEN list_contains(job_roles, 'CleaningPersonnel') THEN 'Cleaning Personnel'
            ELSE 'Security' END AS job_position
FROM employees JOIN branches USING (branch_number)
WHERE first_name ILIKE 'ka%' AND last_name IS NOT NULL
