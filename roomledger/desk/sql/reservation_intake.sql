WITH requests AS (SELECT DISTINCT ON (request_number) * FROM desk_requests WHERE kind = 'reservation'),
rooms AS (SELECT branch_number, unnest(rooms, max_depth := 2), true AS known FROM branches),
judged AS (
    SELECT q.*,
           CASE WHEN known IS NULL THEN 'unknown_room'
                WHEN guest_num IS NOT NULL AND guest_num NOT IN (SELECT guest_num FROM guests)
                    THEN 'unknown_guest' END AS reject
    FROM requests q LEFT JOIN rooms USING (branch_number, room_number)
),
made AS (
    SELECT request_number,
           (SELECT coalesce(max(reservation_number), 0) FROM reservations)
               + row_number() OVER (ORDER BY request_number) AS reservation_number,
           branch_number, room_number, guest_num, requested_at AS created_time,
           event_time::DATE AS check_in, end_time::DATE AS check_out
    FROM judged WHERE reject IS NULL
)
SELECT * FROM (SELECT request_number, reject FROM judged) LEFT JOIN made USING (request_number)
