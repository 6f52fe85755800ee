SELECT employee_num, citizen_id,
       first_name || ' ' || coalesce(middle_name || ' ', '') || last_name AS full_name, gender,
       (2019 - year(birth_date) - (strftime(birth_date, '%m%d') > '1115')::INT)::INT AS age,
       b.branch_number, branch_name,
       CASE WHEN list_contains(job_roles, 'Manager') THEN 'Manager'
            WHEN list_contains(job_roles, 'Accountant') THEN 'Accountant'
            WHEN list_contains(job_roles, 'CleaningPersonnel') THEN 'Cleaning Personnel'
            ELSE 'Security' END AS job_position,
       daily_wage, trunc(list_avg([s.length_hours FOR s IN shifts]))::INT AS avg_shift_hours
FROM employees e LEFT JOIN branches b ON b.branch_number = e.branch_number
