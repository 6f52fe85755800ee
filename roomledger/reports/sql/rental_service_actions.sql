WITH done AS (
    SELECT service_number, count(entry_name)::INT AS action_count,
           string_agg('{' || catalog_number || ':"' || entry_name || '"}', ',' ORDER BY catalog_number)
               AS actions
    FROM (SELECT service_number, unnest(action_numbers) AS catalog_number FROM room_services)
    JOIN catalog_entries USING (catalog_number)
    WHERE kind = 'action'
    GROUP BY ALL
)
SELECT service_number, rental_number,
       CASE origin WHEN 'requested' THEN 'Requested Service' ELSE 'Routine Service' END AS service_category,
       action_count, actions, s.start_time, date_diff('minute', s.start_time, s.end_time) AS duration_minutes
FROM room_services s
JOIN rentals USING (rental_number)
JOIN employees ON employee_num = cleaner_num AND list_contains(job_roles, 'CleaningPersonnel')
JOIN done USING (service_number)
WHERE origin IN ('requested', 'routine')
