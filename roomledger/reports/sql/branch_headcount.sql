SELECT branch_number, branch_name, b.email, district, province, count(*) AS employee_count,
       min(employee_num) FILTER (list_contains(job_roles, 'Accountant')) AS accountant_num,
       (sum(count(*)) OVER (PARTITION BY province))::BIGINT AS province_count,
       (SELECT count(*) FROM employees) AS chain_count
FROM branches b JOIN employees USING (branch_number)
GROUP BY 1, 2, 3, 4, 5
