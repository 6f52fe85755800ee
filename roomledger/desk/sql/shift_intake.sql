WITH requests AS (SELECT DISTINCT ON (request_number) * FROM desk_requests WHERE kind = 'shift'),
held AS (SELECT employee_num, unnest(shifts) AS shift FROM employees),
judged AS (
    SELECT q.*, coalesce(len(e.shifts), 0) AS stored_count,
           CASE WHEN e.employee_num IS NULL THEN 'unknown_employee'
                WHEN q.shift.working_day IS NULL THEN 'no_shift'
                WHEN EXISTS (
                    SELECT 1 FROM held h
                    WHERE h.employee_num = q.employee_num AND h.shift IS NOT DISTINCT FROM q.shift)
                    THEN 'shift_exists'
                WHEN row_number() OVER (PARTITION BY q.employee_num, q.shift ORDER BY request_number) > 1
                    THEN 'shift_exists' END AS reject
    FROM requests q LEFT JOIN employees e ON e.employee_num = q.employee_num
),
made AS (
    SELECT request_number, employee_num, shift.*,
           stored_count + row_number() OVER (PARTITION BY employee_num ORDER BY request_number) AS shift_count
    FROM judged WHERE reject IS NULL
)
SELECT * FROM (SELECT request_number, reject FROM judged) LEFT JOIN made USING (request_number)
