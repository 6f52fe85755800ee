SELECT year(transaction_time)::INT AS year, month(transaction_time)::INT AS month, count(*) AS payment_count,
       sum(amount) AS income, avg(amount) AS avg_payment,
       (rank() OVER (ORDER BY sum(amount) DESC))::INT AS income_rank
FROM money_transactions
WHERE kind = 'bill' AND amount IS NOT NULL AND transaction_time IS NOT NULL
GROUP BY 1, 2
