SELECT bill_number, branch_number, year(transaction_time)::INT AS year, month(transaction_time)::INT AS month,
       (row_number() OVER (
           PARTITION BY branch_number, year(transaction_time), month(transaction_time)
           ORDER BY amount DESC NULLS LAST, t.transaction_number NULLS LAST, bill_number))::INT AS ranking,
       t.transaction_number, amount, g.guest_num,
       first_name || ' ' || coalesce(middle_name || ' ', '') || last_name AS full_name, nationality
FROM bills b
JOIN rentals r USING (rental_number)
JOIN guests g ON g.guest_num = b.guest_num
LEFT JOIN money_transactions t ON t.transaction_number = b.transaction_number
QUALIFY ranking <= 10
