SELECT transaction_number, employee_num, branch_number,
       first_name || ' ' || coalesce(middle_name || ' ', '') || last_name AS full_name,
       daily_wage, amount, transaction_time, year(transaction_time)::INT AS year,
       strftime(transaction_time, '%U')::INT
           + (dayofweek(date_trunc('year', transaction_time)) <> 0)::INT AS week
FROM money_transactions JOIN employees USING (employee_num)
WHERE kind = 'wage'
