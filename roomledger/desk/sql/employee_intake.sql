WITH requests AS (SELECT DISTINCT ON (request_number) * FROM desk_requests WHERE kind = 'employee'),
judged AS (
    SELECT *,
           CASE WHEN (branch_number IN (SELECT branch_number FROM branches)) IS NOT TRUE THEN 'unknown_branch'
                WHEN phone IS NULL THEN 'no_phone' END AS reject
    FROM requests
),
made AS (
    SELECT request_number,
           (SELECT coalesce(max(employee_num), 0) FROM employees)
               + row_number() OVER (ORDER BY request_number) AS employee_num,
           branch_number,
           person.first_name || ' ' || coalesce(person.middle_name || ' ', '') || person.last_name
               AS full_name,
           CASE WHEN type_code IN ('Manager', 'Accountant') THEN type_code
                WHEN type_code = 'CleaningPersonnel' THEN 'Cleaning Personnel'
                ELSE 'Security' END AS job_position,
           quantity AS daily_wage, phone
    FROM judged WHERE reject IS NULL
)
SELECT * FROM (SELECT request_number, reject FROM judged) LEFT JOIN made USING (request_number)
