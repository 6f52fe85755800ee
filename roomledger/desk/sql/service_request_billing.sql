WITH requests AS (
    SELECT DISTINCT ON (request_number) *, coalesce(event_time, requested_at) AS moment
    FROM desk_requests WHERE kind = 'service_request'
),
stays AS (SELECT *, unnest([guest_num, guest2_num]) AS guest FROM rentals),
placed AS (
    SELECT request_number, event_time, moment, amount, max(s.rental_number) AS rental_number
    FROM requests q
    LEFT JOIN stays s ON guest = q.guest_num AND moment::DATE BETWEEN s.start_time::DATE AND s.end_time::DATE
    GROUP BY ALL
),
judged AS (
    SELECT q.*, bill_number, bill_lines,
           CASE WHEN q.rental_number IS NULL THEN 'no_rental'
                WHEN bill_number IS NULL THEN 'no_bill' END AS reject
    FROM placed q
    LEFT JOIN bills b ON b.rental_number = q.rental_number AND moment BETWEEN period_start AND period_end
    QUALIFY row_number() OVER (PARTITION BY request_number ORDER BY period_start, bill_number) = 1
),
made AS (
    SELECT request_number,
           (SELECT coalesce(max(service_number), 0) FROM room_services)
               + row_number() OVER (ORDER BY request_number) AS service_number,
           rental_number, bill_number,
           (coalesce(list_max([l.line_number FOR l IN bill_lines]), 0)
               + row_number() OVER (PARTITION BY bill_number ORDER BY request_number))::INT AS line_number,
           event_time + INTERVAL 1 HOUR AS end_time, amount
    FROM judged WHERE reject IS NULL
)
SELECT * FROM (SELECT request_number, reject FROM judged) LEFT JOIN made USING (request_number)
