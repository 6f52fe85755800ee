WITH rooms AS (SELECT *, unnest(rooms, max_depth := 2) FROM branches)
SELECT branch_number, room_number, branch_number::VARCHAR || room_number AS room_code,
       branch_name, province, district, room_floor, room_size,
       CASE WHEN EXISTS (
           SELECT 1 FROM rentals r
           WHERE r.branch_number = m.branch_number AND r.room_number = m.room_number
             AND TIMESTAMP '2019-11-15 11:38:58.380' BETWEEN r.start_time AND r.end_time
       ) THEN 'Occupied' ELSE 'Free' END AS occupancy,
       CASE WHEN EXISTS (
           SELECT 1 FROM reservations v
           WHERE v.branch_number = m.branch_number AND list_contains(v.room_numbers, m.room_number)
             AND TIMESTAMP '2019-11-15 11:38:58.380' BETWEEN v.check_in::TIMESTAMP AND v.check_out::TIMESTAMP
       ) THEN 'Reserved' ELSE 'Not Reserved' END AS reservation
FROM rooms m
