WITH clock AS (SELECT TIMESTAMP '2019-11-15 11:38:58.380' AS as_of),
charged AS (
    SELECT *, coalesce(list_sum([
        coalesce(l.amount, 0) - coalesce(l.discount, 0) FOR l IN bill_lines
        IF l.status IS DISTINCT FROM 'Void' AND coalesce(l.line_time <= as_of, true)]), 0) AS charge
    FROM bills, clock WHERE created_time <= as_of
),
owing AS (
    SELECT b.rental_number, b.guest_num, as_of::DATE - b.created_time::DATE AS days,
           least(charge, sum(charge) OVER queue - coalesce(t.amount, 0)) AS owed
    FROM charged b LEFT JOIN money_transactions t
        ON t.transaction_number = b.transaction_number AND coalesce(t.transaction_time <= as_of, true)
    WINDOW queue AS (
        PARTITION BY b.transaction_number, CASE WHEN b.transaction_number IS NULL THEN bill_number END
        ORDER BY b.created_time, bill_number)
)
SELECT branch_number, o.guest_num, count(*) AS open_bills, sum(owed) AS open_total,
       sum(CASE WHEN days <= 30 THEN owed ELSE 0 END) AS days_0_30,
       sum(CASE WHEN days BETWEEN 31 AND 60 THEN owed ELSE 0 END) AS days_31_60,
       sum(CASE WHEN days BETWEEN 61 AND 90 THEN owed ELSE 0 END) AS days_61_90,
       sum(CASE WHEN days > 90 THEN owed ELSE 0 END) AS days_over_90
FROM owing o LEFT JOIN rentals USING (rental_number)
WHERE owed > 0
GROUP BY ALL
