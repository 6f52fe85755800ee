WITH payments AS (
    SELECT branch_number, amount, transaction_time::DATE AS paid_on, unnest(['day', 'week', 'month']) AS grain
    FROM money_transactions JOIN employees USING (employee_num)
    WHERE kind = 'wage' AND amount IS NOT NULL AND transaction_time IS NOT NULL
)
SELECT grain,
       CASE grain WHEN 'day' THEN paid_on
                  WHEN 'week' THEN greatest(paid_on - dayofweek(paid_on)::INT, make_date(year(paid_on), 1, 1))
                  ELSE make_date(year(paid_on), month(paid_on), 1) END AS period_start,
       branch_number, count(*) AS payment_count, sum(amount) AS total_paid, avg(amount) AS avg_paid
FROM payments
GROUP BY ALL
