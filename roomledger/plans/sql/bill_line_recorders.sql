WITH requests AS (SELECT DISTINCT ON (request_number) * FROM desk_requests),
stays AS (SELECT *, unnest([guest_num, guest2_num]) AS guest FROM rentals),
dated (request_number, rental_number, moment) AS (
    SELECT request_number, rental_number, coalesce(meter.cost_time, requested_at)
    FROM requests
    WHERE kind = 'meter_reading'
      AND branch_number IS NOT NULL AND room_number IS NOT NULL AND event_time IS NOT NULL
    UNION ALL
    SELECT request_number, max(s.rental_number), coalesce(event_time, requested_at)
    FROM requests q JOIN stays s ON guest = q.guest_num
    WHERE kind = 'service_request'
      AND coalesce(event_time, requested_at)::DATE BETWEEN s.start_time::DATE AND s.end_time::DATE
    GROUP BY ALL
    UNION ALL
    SELECT request_number, i.rental_number, coalesce(event_time, requested_at)
    FROM requests JOIN inspections i USING (inspection_number)
    WHERE kind = 'damage' AND object_numbers[1] IS NOT NULL AND amount > 0
),
placed AS (
    SELECT request_number, bill_number FROM requests WHERE kind = 'bill_line'
    UNION ALL
    SELECT request_number, first(bill_number ORDER BY period_start, bill_number)
    FROM dated JOIN bills USING (rental_number)
    WHERE moment BETWEEN period_start AND period_end
    GROUP BY ALL
),
lines AS (
    SELECT p.bill_number, request_number, kind, employee_num, requested_at, discount,
           CASE WHEN kind = 'meter_reading' THEN
               (meter.electricity_units::BIGINT - lag(meter.electricity_units) OVER room)
                   * meter.electricity_rate
               + (meter.water_units::BIGINT - lag(meter.water_units) OVER room) * meter.water_rate
           ELSE amount END AS amount
    FROM placed p JOIN requests USING (request_number)
    WINDOW room AS (PARTITION BY kind, branch_number, room_number ORDER BY event_time, request_number)
)
SELECT bill_number,
       (coalesce(list_max([l.line_number FOR l IN bill_lines]), 0)
           + row_number() OVER (PARTITION BY bill_number ORDER BY request_number))::INT AS line_number,
       request_number, kind, employee_num AS recorder_num,
       first_name || coalesce(' ' || middle_name, '') || ' ' || last_name AS recorder_name,
       requested_at AS recorded_time, amount::DECIMAL(19, 4) AS amount, discount
FROM lines JOIN bills USING (bill_number) LEFT JOIN employees USING (employee_num)
