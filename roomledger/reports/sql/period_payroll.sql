SELECT branch_number, count(DISTINCT employee_num) AS employee_count, count(*) AS payment_count,
       sum(amount) AS total_paid, avg(amount) AS avg_payment,
       sum(amount)::DOUBLE / count(DISTINCT employee_num) AS avg_per_employee
FROM money_transactions JOIN employees USING (employee_num)
WHERE kind = 'wage' AND amount IS NOT NULL AND year(transaction_time) = 2019
GROUP BY ALL
