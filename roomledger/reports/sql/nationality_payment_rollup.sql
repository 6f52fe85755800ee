WITH payments AS (
    SELECT bill_number, guest_num, line_time, sum(amount) AS payment
    FROM (SELECT bill_number, guest_num, unnest(bill_lines, max_depth := 2) FROM bills)
    WHERE year(line_time) BETWEEN 2017 AND 2019
    GROUP BY ALL
),
monthly AS (
    SELECT nationality, date_trunc('month', line_time), max(payment) AS highest, avg(payment) AS average
    FROM payments JOIN guests USING (guest_num)
    GROUP BY ALL
)
SELECT nationality, count(highest)::INT AS month_count,
       avg(highest) AS avg_monthly_max, avg(average) AS avg_monthly_avg
FROM monthly
GROUP BY ALL
