WITH calls AS (
    SELECT DISTINCT request_number, employee_num, catalog_number FROM desk_requests WHERE kind = 'withdrawal'
),
stock AS (
    SELECT branch_number, returning_supply_number AS catalog_number,
           (if(count(quantity) FILTER (entry_type = 'P') > 0, sum(quantity) FILTER (entry_type IN ('P', 'R')), 0)
               - coalesce(sum(quantity) FILTER (entry_type = 'W'), 0))::BIGINT AS on_hand
    FROM inventory_entries
    GROUP BY ALL
)
SELECT c.*, e.branch_number,
       (SELECT min(a.employee_num) FROM employees a
        WHERE a.branch_number = e.branch_number AND list_contains(a.job_roles, 'Accountant')) AS accountant_num,
       on_hand
FROM calls c
LEFT JOIN employees e ON e.employee_num = c.employee_num
LEFT JOIN stock s ON s.branch_number = e.branch_number AND s.catalog_number = c.catalog_number
