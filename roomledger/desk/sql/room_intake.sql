WITH requests AS (SELECT DISTINCT ON (request_number) * FROM desk_requests WHERE kind = 'room'),
judged AS (
    SELECT q.*,
           CASE WHEN b.branch_number IS NULL THEN 'unknown_branch'
                WHEN room_number IS NULL OR room_number < 0 THEN 'bad_room'
                WHEN list_contains([m.room_number FOR m IN b.rooms], room_number) THEN 'room_exists'
                WHEN row_number() OVER (PARTITION BY q.branch_number, room_number ORDER BY request_number) > 1
                    THEN 'room_exists' END AS reject
    FROM requests q LEFT JOIN branches b ON b.branch_number = q.branch_number
),
made AS (
    SELECT request_number, branch_number, room_number, type_code AS room_size,
           (room_number::VARCHAR)[1]::INT AS room_floor
    FROM judged WHERE reject IS NULL
)
SELECT * FROM (SELECT request_number, reject FROM judged) LEFT JOIN made USING (request_number)
