WITH rooms AS (SELECT branch_number, unnest(rooms).room_number AS room_number FROM branches),
blocks AS (
    SELECT branch_number, room_number, start_time AS low, end_time AS high FROM rentals
    UNION ALL
    SELECT branch_number, unnest(room_numbers), check_in::TIMESTAMP, check_out::TIMESTAMP FROM reservations
),
requests AS (
    SELECT DISTINCT request_number, branch_number, room_number, requested_at::DATE AS requested_on,
           coalesce(event_time, requested_at)::DATE AS check_in,
           coalesce(end_time, check_in + INTERVAL 3 MONTH)::DATE AS check_out, (check_out - check_in)::INT AS nights
    FROM desk_requests JOIN rooms USING (branch_number, room_number) WHERE kind = 'reservation'
),
-- The nearest free stay is the one asked for, or lies right before or after some booking.
tried AS (
    SELECT q.*, unnest([check_in, high::DATE + 1, (low - INTERVAL 1 MICROSECOND)::DATE - nights]) AS arrival
    FROM requests q JOIN blocks USING (branch_number, room_number) WHERE nights >= 0
),
free AS (
    FROM tried t
    WHERE NOT EXISTS (
        FROM blocks b
        WHERE b.branch_number = t.branch_number AND b.room_number = t.room_number
          AND low <= (arrival + nights)::TIMESTAMP AND high >= arrival::TIMESTAMP
    )
)
SELECT request_number, branch_number, room_number, check_in, check_out,
       max(arrival) FILTER (arrival < check_in AND arrival >= requested_on) AS earlier_check_in,
       min(arrival) FILTER (arrival > check_in AND year(arrival + nights) <= 9999) AS later_check_in
FROM free
GROUP BY request_number, branch_number, room_number, check_in, check_out
HAVING count(*) FILTER (arrival = check_in) = 0
