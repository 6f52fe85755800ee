SELECT employee_num, first_name || ' ' || coalesce(middle_name || ' ', '') || last_name AS full_name,
       branch_number, count(*) AS payment_count, sum(amount) AS total_paid
FROM money_transactions JOIN employees USING (employee_num)
WHERE kind = 'wage' AND amount IS NOT NULL AND year(transaction_time) = 2019
GROUP BY ALL
HAVING sum(amount) BETWEEN 10000 AND 30000
