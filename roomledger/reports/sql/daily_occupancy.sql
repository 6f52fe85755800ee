WITH rooms AS (SELECT branch_number, unnest(rooms, max_depth := 2) FROM branches),
room_days AS (
    SELECT *, unnest(range(TIMESTAMP '2019-01-01', TIMESTAMP '2020-01-01', INTERVAL 1 DAY)) AS midnight
    FROM rooms
),
marked AS (
    SELECT branch_number, room_size, midnight::DATE AS stay_date,
           EXISTS (
               SELECT 1 FROM rentals r
               WHERE r.branch_number = d.branch_number AND r.room_number = d.room_number
                 AND d.midnight BETWEEN r.start_time AND r.end_time) AS occupied
    FROM room_days d
)
SELECT branch_number, room_size, stay_date, count(*) AS room_count,
       count(*) FILTER (occupied) AS occupied_count, count(*) FILTER (occupied) / count(*) AS occupancy_rate
FROM marked
GROUP BY ALL
