WITH requests AS (SELECT DISTINCT ON (request_number) * FROM desk_requests WHERE kind = 'branch'),
judged AS (
    SELECT *,
           CASE WHEN place.branch_name IS NULL OR phone IS NULL THEN 'incomplete'
                WHEN place.branch_name IN (SELECT branch_name FROM branches) THEN 'name_taken'
                WHEN EXISTS (
                    SELECT 1 FROM requests e
                    WHERE e.place.branch_name = q.place.branch_name AND e.phone IS NOT NULL
                      AND e.request_number < q.request_number) THEN 'name_taken' END AS reject
    FROM requests q
),
made AS (
    SELECT request_number,
           (SELECT coalesce(max(branch_number), 0) FROM branches)
               + row_number() OVER (ORDER BY request_number) AS branch_number,
           place.branch_name, place.province, place.postal_code, phone
    FROM judged WHERE reject IS NULL
)
SELECT * FROM (SELECT request_number, reject FROM judged) LEFT JOIN made USING (request_number)
