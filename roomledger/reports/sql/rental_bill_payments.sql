WITH lines AS (SELECT bill_number, unnest(bill_lines, max_depth := 2) FROM bills),
stays AS (SELECT *, unnest(list_distinct([guest_num, guest2_num])) AS guest FROM rentals)
SELECT bill_number, rental_number, b.description, b.created_time,
       sum(l.amount) FILTER (s.guest = s.guest_num) AS billed,
       sum(l.discount) FILTER (s.guest = s.guest_num) AS discounted,
       t.amount AS transacted, sum(l.amount) AS billed_weighted, sum(l.discount) AS discounted_weighted,
       sum(t.amount) AS transacted_weighted
FROM bills b
JOIN lines l USING (bill_number)
JOIN stays s USING (rental_number)
LEFT JOIN money_transactions t USING (transaction_number)
GROUP BY ALL
