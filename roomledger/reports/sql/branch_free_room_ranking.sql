WITH rooms AS (SELECT branch_number, unnest(rooms, max_depth := 2) FROM branches),
vacant AS (
    SELECT * FROM rooms m
    WHERE NOT EXISTS (
            SELECT 1 FROM rentals r
            WHERE r.branch_number = m.branch_number AND r.room_number = m.room_number
              AND r.start_time <= TIMESTAMP '2017-02-11' AND r.end_time >= TIMESTAMP '2016-11-11')
      AND NOT EXISTS (
            SELECT 1 FROM reservations v
            WHERE v.branch_number = m.branch_number AND list_contains(v.room_numbers, m.room_number)
              AND v.check_in <= DATE '2017-02-11' AND v.check_out >= DATE '2016-11-11')
),
counted AS (
    SELECT branch_number, branch_name, coalesce(len(b.rooms), 0) AS room_count,
           (SELECT count(*) FROM vacant v WHERE v.branch_number = b.branch_number) AS free_count
    FROM branches b
)
SELECT *, rank() OVER (ORDER BY free_count DESC) AS free_rank FROM counted
