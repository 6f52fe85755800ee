WITH requests AS (SELECT DISTINCT ON (request_number) * FROM desk_requests WHERE kind = 'bill_line'),
judged AS (
    SELECT q.*, bill_lines, CASE WHEN b.bill_number IS NULL THEN 'unknown_bill' END AS reject
    FROM requests q LEFT JOIN bills b ON b.bill_number = q.bill_number
),
made AS (
    SELECT request_number, bill_number,
           (coalesce(list_max([l.line_number FOR l IN bill_lines]), 0)
               + row_number() OVER (PARTITION BY bill_number ORDER BY request_number))::INT AS line_number,
           left(item_name, 40) AS item_name, amount, discount, status, requested_at AS line_time
    FROM judged WHERE reject IS NULL
)
SELECT * FROM (SELECT request_number, reject FROM judged) LEFT JOIN made USING (request_number)
