WITH rooms AS (SELECT branch_number, unnest(rooms).room_number AS room_number FROM branches),
blocks AS (
    SELECT branch_number, room_number, start_time AS low, end_time AS high FROM rentals
    UNION ALL
    SELECT branch_number, unnest(room_numbers), check_in::TIMESTAMP, check_out::TIMESTAMP FROM reservations
),
requests AS (
    SELECT DISTINCT request_number, branch_number, room_number, coalesce(event_time, requested_at)::DATE AS check_in,
           coalesce(end_time, check_in + INTERVAL 3 MONTH)::DATE AS check_out
    FROM desk_requests WHERE kind = 'reservation'
),
pairs AS (
    SELECT request_number, r.room_number, r.branch_number = q.branch_number AS in_branch,
           in_branch AND r.room_number = q.room_number AS is_wanted,
           NOT EXISTS (
               FROM blocks b
               WHERE b.branch_number = r.branch_number AND b.room_number = r.room_number
                 AND low <= check_out::TIMESTAMP AND high >= check_in::TIMESTAMP
           ) AS is_free
    FROM requests q, rooms r
),
judged AS (
    SELECT request_number, check_in, check_out,
           CASE WHEN check_in > check_out THEN 'bad_window'
                WHEN count(*) FILTER (is_wanted) = 0 THEN 'unknown_room'
                WHEN count(*) FILTER (is_wanted AND is_free) > 0 THEN 'free'
                ELSE 'taken' END AS verdict,
           count(*) FILTER (is_free AND in_branch) AS branch_rooms, count(*) FILTER (is_free) AS chain_rooms,
           min(p.room_number) FILTER (is_free AND in_branch) AS lowest
    FROM requests LEFT JOIN pairs p USING (request_number)
    GROUP BY request_number, check_in, check_out
)
SELECT request_number, check_in, check_out, verdict,
       if(verdict = 'bad_window', NULL, branch_rooms) AS free_in_branch,
       if(verdict = 'bad_window', NULL, chain_rooms) AS free_in_chain,
       if(verdict = 'taken', lowest, NULL) AS other_room
FROM judged
