WITH settled AS (
    SELECT *,
           (SELECT max(b.created_time) FROM bills b WHERE b.transaction_number = t.transaction_number) AS billed
    FROM money_transactions t
)
SELECT transaction_number, billed IS NOT NULL AS repaired,
       coalesce(billed + INTERVAL 30 MINUTE, s.transaction_time) AS transaction_time,
       if(billed IS NULL, s.created_time, s.transaction_time - INTERVAL 30 MINUTE) AS created_time,
       if(billed IS NULL, s.modified_time, s.created_time) AS modified_time
FROM settled s
