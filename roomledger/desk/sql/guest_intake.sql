WITH requests AS (SELECT DISTINCT ON (request_number) * FROM desk_requests WHERE kind = 'guest'),
judged AS (SELECT *, CASE WHEN phone IS NULL THEN 'no_phone' END AS reject FROM requests),
made AS (
    SELECT request_number,
           (SELECT coalesce(max(guest_num), 0) FROM guests)
               + row_number() OVER (ORDER BY request_number) AS guest_num,
           person.first_name || ' ' || coalesce(person.middle_name || ' ', '') || person.last_name
               AS full_name,
           person.birth_date, person.nationality, phone
    FROM judged WHERE reject IS NULL
)
SELECT * FROM (SELECT request_number, reject FROM judged) LEFT JOIN made USING (request_number)
