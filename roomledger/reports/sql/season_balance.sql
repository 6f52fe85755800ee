SELECT year(transaction_time)::INT AS year,
       CASE WHEN month(transaction_time) BETWEEN 3 AND 10 THEN 'low' ELSE 'high' END AS season,
       coalesce(sum(amount) FILTER (kind = 'bill'), 0) AS income,
       coalesce(sum(amount) FILTER (kind = 'wage'), 0) AS wages,
       coalesce(sum(amount) FILTER (kind = 'purchase'), 0) AS purchases,
       coalesce(sum(CASE kind WHEN 'bill' THEN amount ELSE -amount END), 0) AS balance
FROM money_transactions
WHERE kind IN ('bill', 'wage', 'purchase') AND transaction_time IS NOT NULL
GROUP BY ALL
