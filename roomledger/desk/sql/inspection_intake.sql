WITH requests AS (SELECT DISTINCT ON (request_number) * FROM desk_requests WHERE kind = 'inspection'),
judged AS (
    SELECT request_number, requested_at, employee_num, r.*,
           CASE WHEN q.rental_number IS NULL THEN 'no_rental'
                WHEN employee_num IS NULL THEN 'no_employee'
                WHEN description IS NULL THEN 'no_description'
                WHEN r.rental_number IS NULL THEN 'unknown_rental' END AS reject
    FROM requests q LEFT JOIN rentals r ON r.rental_number = q.rental_number
),
made AS (
    SELECT request_number,
           (SELECT coalesce(max(inspection_number), 0) FROM inspections)
               + row_number() OVER (ORDER BY request_number) AS inspection_number,
           requested_at AS inspection_time, rental_number, employee_num, branch_number, room_number
    FROM judged WHERE reject IS NULL
)
SELECT * FROM (SELECT request_number, reject FROM judged) LEFT JOIN made USING (request_number)
