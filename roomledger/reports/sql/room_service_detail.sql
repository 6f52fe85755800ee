WITH done AS (
    SELECT service_number, count(*)::INT AS action_count,
           string_agg(catalog_number, ';' ORDER BY catalog_number) AS numbers
    FROM (SELECT service_number, origin, unnest(action_numbers) AS catalog_number FROM room_services)
    JOIN catalog_entries USING (catalog_number)
    WHERE kind = 'action' AND origin IN ('requested', 'routine')
    GROUP BY ALL
)
SELECT service_number, rental_number, r.branch_number::VARCHAR || r.room_number AS room_code,
       CASE origin WHEN 'requested' THEN 'Requested Service' WHEN 'routine' THEN 'Routine Service'
                   ELSE 'Undefined' END AS service_category,
       CASE s.service_type WHEN 'R' THEN 'Resupply' ELSE 'Cleaning' END AS service_type,
       action_count, coalesce(numbers, 'Undefined') AS actions, s.start_time, s.end_time
FROM room_services s
JOIN rentals r USING (rental_number)
JOIN employees ON employee_num = cleaner_num AND list_contains(job_roles, 'CleaningPersonnel')
LEFT JOIN done USING (service_number)
