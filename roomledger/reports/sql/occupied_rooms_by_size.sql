WITH rooms AS (SELECT branch_number, unnest(rooms, max_depth := 2) FROM branches),
status AS (
    SELECT branch_number, room_size,
           EXISTS (
               SELECT 1 FROM rentals r
               WHERE r.branch_number = m.branch_number AND r.room_number = m.room_number
                 AND TIMESTAMP '2019-11-15 11:38:58.380' BETWEEN r.start_time AND r.end_time) AS occupied,
           EXISTS (
               SELECT 1 FROM reservations v
               WHERE v.branch_number = m.branch_number AND list_contains(v.room_numbers, m.room_number)
                 AND v.check_in <= DATE '2019-11-15' AND v.check_out > DATE '2019-11-15') AS reserved
    FROM rooms m
)
SELECT branch_number, room_size, count(*) AS room_count,
       count(*) FILTER (occupied) AS occupied_count, count(*) FILTER (reserved) AS reserved_count
FROM status
GROUP BY ALL
