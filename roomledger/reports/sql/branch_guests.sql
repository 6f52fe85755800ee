WITH stays AS (
    SELECT branch_number, start_time, unnest(list_distinct([guest_num, guest2_num])) AS guest_num FROM rentals
)
SELECT branch_number, guest_num,
       first_name || ' ' || coalesce(middle_name || ' ', '') || last_name AS full_name,
       count(*) AS rental_count, min(start_time) AS first_arrival, max(start_time) AS last_arrival
FROM stays JOIN guests USING (guest_num)
GROUP BY ALL
