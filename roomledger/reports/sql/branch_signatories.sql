SELECT branch_number, branch_name,
       min(employee_num) FILTER (list_contains(job_roles, 'Manager')) AS manager_num,
       min(employee_num) FILTER (list_contains(job_roles, 'Accountant')) AS accountant_num
FROM branches LEFT JOIN employees USING (branch_number)
GROUP BY ALL
