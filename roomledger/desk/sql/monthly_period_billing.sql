WITH requests AS (SELECT DISTINCT ON (request_number) * FROM desk_requests WHERE kind = 'next_period'),
judged AS (
    SELECT request_number, event_time, amount, r.*,
           CASE WHEN r.rental_number IS NULL THEN 'unknown_rental'
                WHEN event_time IS NULL THEN 'no_start' END AS reject
    FROM requests q LEFT JOIN rentals r ON r.rental_number = q.rental_number
),
made AS (
    SELECT request_number,
           (SELECT coalesce(max(bill_number), 0) FROM bills)
               + row_number() OVER (ORDER BY request_number) AS bill_number,
           rental_number, event_time AS period_start, event_time + INTERVAL 30 DAY AS period_end,
           amount AS fee, guest_num,
           (SELECT min(e.employee_num) FROM employees e
            WHERE e.branch_number = q.branch_number AND list_contains(job_roles, 'Manager')) AS manager_num
    FROM judged q WHERE reject IS NULL
)
SELECT * FROM (SELECT request_number, reject FROM judged) LEFT JOIN made USING (request_number)
