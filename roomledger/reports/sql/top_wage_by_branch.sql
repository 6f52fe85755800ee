SELECT m.branch_number, e.employee_num,
       e.first_name || ' ' || coalesce(e.middle_name || ' ', '') || e.last_name AS full_name,
       e.nickname, e.gender, amount, count(*) AS payment_count
FROM money_transactions t
JOIN employees e ON e.employee_num = t.employee_num
JOIN employees m ON m.employee_num = t.manager_num
WHERE kind = 'wage' AND amount IS NOT NULL
  AND list_contains(m.job_roles, 'Manager') AND m.branch_number IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6
QUALIFY row_number() OVER (PARTITION BY m.branch_number ORDER BY amount DESC, e.employee_num) = 1
