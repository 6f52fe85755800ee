WITH said AS (SELECT guest_num, unnest(feedback, max_depth := 2) FROM guests),
stays AS (SELECT *, unnest(list_distinct([guest_num, guest2_num])) AS guest FROM rentals),
placed AS (
    SELECT feedback_number, status, branch_number
    FROM said f LEFT JOIN stays s ON s.guest = f.guest_num AND s.start_time <= f.created_time
    QUALIFY row_number() OVER (PARTITION BY feedback_number ORDER BY start_time DESC, rental_number DESC) = 1
),
rented AS (SELECT branch_number, count(*) AS rental_count FROM rentals GROUP BY ALL)
SELECT branch_number, count(feedback_number) AS feedback_count,
       count(*) FILTER (status = 'I') AS ignored, count(*) FILTER (status = 'H') AS high_priority,
       count(*) FILTER (status = 'L') AS low_priority, count(*) FILTER (status = 'R') AS reviewed,
       count(feedback_number) FILTER (status IS NULL OR status NOT IN ('I', 'H', 'L', 'R')) AS other_status,
       rental_count, count(feedback_number) / rental_count AS feedback_per_rental
FROM rented FULL JOIN placed USING (branch_number)
GROUP BY branch_number, rental_count
