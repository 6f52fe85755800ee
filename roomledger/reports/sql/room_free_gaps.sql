WITH rooms AS (SELECT branch_number, unnest(rooms).room_number AS room_number FROM branches),
blocks AS (
    SELECT * FROM (
        SELECT branch_number, room_number, start_time AS low, end_time AS high FROM rentals
        UNION ALL
        SELECT branch_number, unnest(room_numbers), check_in::TIMESTAMP, check_out::TIMESTAMP FROM reservations
    ) JOIN rooms USING (branch_number, room_number)
    WHERE low <= high
),
beginnings AS (
    SELECT branch_number, room_number, NULL::TIMESTAMP AS free_after FROM rooms
    UNION
    SELECT branch_number, room_number, high FROM blocks b
    WHERE NOT EXISTS (
        FROM blocks o
        WHERE o.branch_number = b.branch_number AND o.room_number = b.room_number AND o.low <= b.high AND o.high > b.high
    )
)
SELECT branch_number, room_number,
       row_number() OVER (PARTITION BY branch_number, room_number ORDER BY free_after NULLS FIRST) AS gap_number,
       free_after,
       (SELECT min(low) FROM blocks b
        WHERE b.branch_number = g.branch_number AND b.room_number = g.room_number
          AND (free_after IS NULL OR low > free_after)) AS free_before
FROM beginnings g
