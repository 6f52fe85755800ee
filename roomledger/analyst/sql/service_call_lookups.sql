WITH calls AS (
    SELECT DISTINCT request_number, guest_num, coalesce(event_time, requested_at) AS service_time
    FROM desk_requests WHERE kind = 'service_request'
),
staying AS (
    SELECT *, (SELECT max(rental_number) FROM rentals r
               WHERE c.guest_num IN (r.guest_num, r.guest2_num)
                 AND service_time::DATE BETWEEN start_time::DATE AND end_time::DATE) AS rental_number
    FROM calls c
),
billed AS (
    SELECT *, (SELECT bill_number FROM bills b
               WHERE b.rental_number = s.rental_number AND service_time BETWEEN period_start AND period_end
               ORDER BY period_start, bill_number LIMIT 1) AS bill_number
    FROM staying s
)
SELECT *, (SELECT coalesce(list_max([line.line_number FOR line IN bill_lines]), 1) FROM bills b
           WHERE b.bill_number = billed.bill_number) AS last_line
FROM billed
