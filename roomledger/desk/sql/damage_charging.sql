WITH requests AS (SELECT DISTINCT ON (request_number) * FROM desk_requests WHERE kind = 'damage'),
found AS (SELECT unnest(damages) AS damage FROM inspections),
judged AS (
    SELECT request_number, amount, b.bill_number, bill_lines,
           left('Property Damage Fee for ' || c.category || ' objId: ' || object_numbers[1], 40) AS item_name,
           CASE WHEN i.inspection_number IS NULL THEN 'unknown_inspection'
                WHEN object_numbers[1] IS NULL THEN 'no_object'
                WHEN amount > 0 AND b.bill_number IS NULL THEN 'no_bill' END AS reject
    FROM requests q
    LEFT JOIN inspections i ON i.inspection_number = q.inspection_number
    LEFT JOIN catalog_entries c ON c.catalog_number = q.catalog_number AND c.kind = 'object_model'
    LEFT JOIN bills b ON b.rental_number = i.rental_number
        AND coalesce(event_time, requested_at) BETWEEN period_start AND period_end
    QUALIFY row_number() OVER (PARTITION BY request_number ORDER BY period_start, b.bill_number) = 1
),
made AS (
    SELECT request_number,
           (SELECT coalesce(max(damage.damage_number), 0) FROM found)
               + row_number() OVER (ORDER BY request_number) AS damage_number,
           (SELECT coalesce(max(damage.maintenance.maintenance_number), 0) FROM found)
               + row_number() OVER (ORDER BY request_number) AS maintenance_number
    FROM judged WHERE reject IS NULL
),
charged AS (
    SELECT request_number, bill_number,
           (coalesce(list_max([l.line_number FOR l IN bill_lines]), 0)
               + row_number() OVER (PARTITION BY bill_number ORDER BY request_number))::INT AS line_number,
           item_name, amount
    FROM judged WHERE reject IS NULL AND amount > 0
)
SELECT *
FROM (SELECT request_number, reject FROM judged)
LEFT JOIN made USING (request_number)
LEFT JOIN charged USING (request_number)
