WITH listed AS (
    SELECT 'guest' AS owner_type, guest_num AS owner_num, unnest(phones) AS phone FROM guests
    UNION ALL
    SELECT 'employee', employee_num, unnest(phones) FROM employees
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY owner_type, owner_num ORDER BY phone) AS n FROM listed)
SELECT owner_type, owner_num, string_agg(phone, ';' ORDER BY n) FILTER (n <= 3) AS kept,
       string_agg(phone, ';' ORDER BY n) FILTER (n > 3) AS dropped
FROM ranked
GROUP BY ALL
