WITH requests AS (SELECT DISTINCT ON (request_number) * FROM desk_requests WHERE kind = 'rental'),
rooms AS (SELECT branch_number, unnest(rooms, max_depth := 2), true AS known FROM branches),
judged AS (
    SELECT q.*,
           CASE WHEN (guest_num IN (SELECT guest_num FROM guests)) IS NOT TRUE THEN 'unknown_guest'
                WHEN guest2_num IS NOT NULL AND guest2_num NOT IN (SELECT guest_num FROM guests)
                    THEN 'unknown_guest'
                WHEN known IS NULL THEN 'unknown_room'
                WHEN event_time IS NULL OR (type_code IN ('D', 'M')) IS NOT TRUE THEN 'bad_terms'
           END AS reject
    FROM requests q LEFT JOIN rooms USING (branch_number, room_number)
),
made AS (
    SELECT request_number,
           (SELECT coalesce(max(rental_number), 0) FROM rentals) + row_number() OVER turn AS rental_number,
           (SELECT coalesce(max(bill_number), 0) FROM bills) + row_number() OVER turn AS bill_number,
           len(list_distinct([guest_num, guest2_num]))::INT AS guest_count, event_time AS period_start,
           if(type_code = 'M', event_time + INTERVAL 30 MONTH, end_time) AS period_end,
           if(type_code = 'M', 6000, 500 * (end_time::DATE - event_time::DATE))::DECIMAL(19, 4) AS fee,
           (SELECT min(e.employee_num) FROM employees e
            WHERE e.branch_number = q.branch_number AND list_contains(job_roles, 'Manager')) AS manager_num
    FROM judged q WHERE reject IS NULL
    WINDOW turn AS (ORDER BY request_number)
)
SELECT * FROM (SELECT request_number, reject FROM judged) LEFT JOIN made USING (request_number)
