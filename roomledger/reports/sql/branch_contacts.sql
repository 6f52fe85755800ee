SELECT branch_number, employee_num AS manager_num, branch_name, street, district, province, postal_code,
       b.email AS branch_email, list_min(b.phones) AS phone,
       first_name || ' ' || coalesce(middle_name || ' ', '') || last_name AS full_name,
       nickname, e.email AS manager_email
FROM branches b JOIN employees e USING (branch_number)
WHERE list_contains(job_roles, 'Manager') AND len(b.phones) > 0
ORDER BY province NULLS FIRST, district NULLS FIRST, street NULLS FIRST
