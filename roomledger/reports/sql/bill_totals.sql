WITH lines AS (SELECT bill_number, unnest(bill_lines, max_depth := 2) FROM bills)
SELECT bill_number, count(line_number)::INT AS line_count, coalesce(max(line_number), 1) AS last_line,
       coalesce(sum(amount), 0) - coalesce(sum(discount), 0) AS net_total
FROM bills LEFT JOIN lines USING (bill_number)
GROUP BY ALL
