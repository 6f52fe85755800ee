WITH said AS (SELECT guest_num, unnest(feedback, max_depth := 2) FROM guests),
stays AS (SELECT *, unnest(list_distinct([guest_num, guest2_num])) AS guest FROM rentals)
SELECT feedback_number, f.guest_num, created_time, status, rental_number, branch_number
FROM said f LEFT JOIN stays s ON s.guest = f.guest_num AND s.start_time <= f.created_time
QUALIFY row_number() OVER (PARTITION BY feedback_number ORDER BY start_time DESC, rental_number DESC) = 1
