WITH requests AS (SELECT DISTINCT ON (request_number) * FROM desk_requests WHERE kind = 'maintenance'),
found AS (SELECT unnest(damages) AS damage FROM inspections),
judged AS (SELECT *, CASE WHEN object_numbers[1] IS NULL THEN 'no_object' END AS reject FROM requests),
made AS (
    SELECT request_number,
           (SELECT coalesce(max(damage.maintenance.maintenance_number), 0) FROM found)
               + row_number() OVER (ORDER BY request_number) AS maintenance_number,
           'Not Started' AS status, requested_at AS created_time, employee_num AS requestor_num, category,
           array_to_string(list_sort(list_distinct(object_numbers)), ';') AS objects
    FROM judged WHERE reject IS NULL
)
SELECT * FROM (SELECT request_number, reject FROM judged) LEFT JOIN made USING (request_number)
