WITH requests AS (SELECT DISTINCT ON (request_number) * FROM desk_requests),
links (link, parent) AS (
    VALUES ('rentals.guest_num', 'guests'), ('bills.guest_num', 'guests'),
           ('desk_requests.guest_num', 'guests'), ('bills.rental_number', 'rentals'),
           ('room_services.rental_number', 'rentals'), ('inspections.rental_number', 'rentals'),
           ('desk_requests.rental_number', 'rentals'), ('bills.transaction_number', 'money_transactions'),
           ('inventory_entries.service_number', 'room_services'),
           ('inventory_entries.branch_number', 'branches'), ('employees.branch_number', 'branches'),
           ('desk_requests.employee_num', 'employees')
),
children (link, child_key) AS (
    SELECT 'rentals.guest_num', guest_num FROM rentals
    UNION ALL SELECT 'bills.guest_num', guest_num FROM bills
    UNION ALL SELECT 'desk_requests.guest_num', guest_num FROM requests
    UNION ALL SELECT 'bills.rental_number', rental_number FROM bills
    UNION ALL SELECT 'room_services.rental_number', rental_number FROM room_services
    UNION ALL SELECT 'inspections.rental_number', rental_number FROM inspections
    UNION ALL SELECT 'desk_requests.rental_number', rental_number FROM requests
    UNION ALL SELECT 'bills.transaction_number', transaction_number FROM bills
    UNION ALL SELECT 'inventory_entries.service_number', service_number FROM inventory_entries
    UNION ALL SELECT 'inventory_entries.branch_number', branch_number FROM inventory_entries
    UNION ALL SELECT 'employees.branch_number', branch_number FROM employees
    UNION ALL SELECT 'desk_requests.employee_num', employee_num FROM requests
),
parents (parent, parent_key) AS (
    SELECT 'guests', guest_num FROM guests
    UNION ALL SELECT 'rentals', rental_number FROM rentals
    UNION ALL SELECT 'money_transactions', transaction_number FROM money_transactions
    UNION ALL SELECT 'room_services', service_number FROM room_services
    UNION ALL SELECT 'branches', branch_number FROM branches
    UNION ALL SELECT 'employees', employee_num FROM employees
)
SELECT l.link, count(c.link) AS child_rows, count(c.link) - count(child_key) AS null_rows,
       count(child_key) - count(parent_key) AS dangling_rows,
       count(DISTINCT child_key) FILTER (parent_key IS NULL) AS dangling_values
FROM links l
LEFT JOIN children c ON c.link = l.link
LEFT JOIN parents p ON p.parent = l.parent AND parent_key = child_key
GROUP BY ALL
