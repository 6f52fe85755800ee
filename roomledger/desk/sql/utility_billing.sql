WITH requests AS (SELECT DISTINCT ON (request_number) * FROM desk_requests WHERE kind = 'meter_reading'),
judged AS (
    SELECT request_number, branch_number, room_number, event_time, meter.*, b.bill_number, bill_lines,
           CASE WHEN branch_number IS NULL OR room_number IS NULL OR event_time IS NULL THEN 'incomplete'
                WHEN b.bill_number IS NULL THEN 'no_bill' END AS reject
    FROM requests q
    LEFT JOIN bills b ON b.rental_number = q.rental_number
        AND coalesce(meter.cost_time, requested_at) BETWEEN period_start AND period_end
    QUALIFY row_number() OVER (PARTITION BY request_number ORDER BY period_start, b.bill_number) = 1
),
priced AS (
    SELECT request_number, bill_number,
           (coalesce(list_max([l.line_number FOR l IN bill_lines]), 0)
               + row_number() OVER (PARTITION BY bill_number ORDER BY request_number))::INT AS line_number,
           'Utility Cost for Room ' || room_number AS item_name,
           ((electricity_units::BIGINT - lag(electricity_units) OVER room) * electricity_rate)::DECIMAL(19, 4)
               AS electricity_fee,
           ((water_units::BIGINT - lag(water_units) OVER room) * water_rate)::DECIMAL(19, 4) AS water_fee
    FROM judged WHERE reject IS NULL
    WINDOW room AS (PARTITION BY branch_number, room_number ORDER BY event_time, request_number)
)
SELECT *, (electricity_fee + water_fee)::DECIMAL(19, 4) AS amount
FROM (SELECT request_number, reject FROM judged) LEFT JOIN priced USING (request_number)
