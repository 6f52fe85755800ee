WITH found AS (
    SELECT inspection_number, rental_number, damage.object_number, damage.maintenance AS task
    FROM (SELECT *, unnest(damages) AS damage FROM inspections)
    WHERE damage.maintenance IS NOT NULL
),
requests AS (
    SELECT DISTINCT ON (request_number) * FROM desk_requests
    WHERE kind = 'maintenance' AND object_numbers[1] IS NOT NULL
)
SELECT task.maintenance_number, 'inspection' AS origin, branch_number, inspection_number, task.status, task.category,
       task.description, list_min(task.employee_nums) AS requestor_num, object_number::VARCHAR AS objects,
       task.start_time, task.finish_time
FROM found LEFT JOIN rentals USING (rental_number)
UNION ALL
SELECT (SELECT coalesce(max(task.maintenance_number), 0) FROM found) + row_number() OVER (ORDER BY request_number),
       'standalone', e.branch_number, NULL, 'Not Started', category, description, q.employee_num,
       array_to_string(list_sort(list_distinct(object_numbers)), ';'), NULL, NULL
FROM requests q LEFT JOIN employees e USING (employee_num)
