WITH stays AS (
    SELECT DISTINCT branch_number, unnest(list_distinct([guest_num, guest2_num])) AS guest_num FROM rentals
),
held AS (SELECT guest_num, unnest(passports, max_depth := 2) FROM guests),
stamped AS (SELECT guest_num, unnest(visas, max_depth := 2) FROM held)
SELECT branch_number, count(DISTINCT guest_num) AS guest_count, count(*) AS visa_count,
       avg(departure_date - arrival_date) AS avg_stay_days
FROM stays JOIN stamped USING (guest_num)
WHERE arrival_date IS NOT NULL AND departure_date IS NOT NULL
GROUP BY ALL
