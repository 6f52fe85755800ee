WITH rooms AS (SELECT branch_number, unnest(rooms, max_depth := 2) FROM branches),
pairs AS (
    SELECT branch_number, rental_number, end_time::DATE - start_time::DATE AS stay,
           len(list_distinct([guest_num, guest2_num])) AS party,
           unnest(list_distinct([guest_num, guest2_num])) AS guest
    FROM rentals JOIN rooms USING (branch_number, room_number)
)
SELECT branch_number, count(DISTINCT rental_number) AS rental_count, count(*) AS guest_count,
       count(DISTINCT guest) AS unique_guests,
       trunc(avg(stay))::INT AS avg_stay_days, trunc(avg(party))::INT AS avg_party_size
FROM pairs
GROUP BY ALL
