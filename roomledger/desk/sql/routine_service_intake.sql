WITH requests AS (SELECT DISTINCT ON (request_number) * FROM desk_requests WHERE kind = 'routine_service'),
cleaners AS (SELECT employee_num FROM employees WHERE list_contains(job_roles, 'CleaningPersonnel')),
judged AS (
    SELECT *,
           CASE WHEN (rental_number IN (SELECT rental_number FROM rentals)) IS NOT TRUE THEN 'unknown_rental'
                WHEN (cleaner_num IN (SELECT * FROM cleaners)) IS NOT TRUE THEN 'not_cleaner' END AS reject
    FROM requests
),
made AS (
    SELECT request_number,
           (SELECT coalesce(max(service_number), 0) FROM room_services)
               + row_number() OVER (ORDER BY request_number) AS service_number,
           rental_number, cleaner_num, type_code AS service_type,
           event_time AS start_time, event_time + INTERVAL 1 HOUR AS end_time
    FROM judged WHERE reject IS NULL
)
SELECT * FROM (SELECT request_number, reject FROM judged) LEFT JOIN made USING (request_number)
