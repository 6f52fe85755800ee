WITH requests AS (SELECT DISTINCT ON (request_number) * FROM desk_requests WHERE kind = 'set_guest')
SELECT guest_num,
       coalesce(last(person.profession ORDER BY request_number) FILTER (person.profession IS NOT NULL),
                g.profession) AS profession,
       coalesce(last(person.email ORDER BY request_number) FILTER (person.email IS NOT NULL),
                g.email) AS email,
       count(request_number) AS request_count
FROM guests g LEFT JOIN requests USING (guest_num)
GROUP BY guest_num, g.profession, g.email
