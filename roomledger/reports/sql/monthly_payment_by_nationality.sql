WITH payments AS (
    SELECT bill_number, guest_num, line_time, sum(amount) AS payment
    FROM (SELECT bill_number, guest_num, unnest(bill_lines, max_depth := 2) FROM bills)
    GROUP BY ALL
)
SELECT nationality, year(line_time)::INT AS year, month(line_time)::INT AS month,
       max(payment) AS max_payment, avg(payment) AS avg_payment
FROM payments JOIN guests USING (guest_num)
GROUP BY ALL
