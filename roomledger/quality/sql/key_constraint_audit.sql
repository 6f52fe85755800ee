SELECT 'catalog_entries' AS table_name, count(*) AS row_count,
       count(catalog_number) - count(DISTINCT catalog_number) AS repeated_keys,
       count(*) FILTER (catalog_number IS NULL OR kind IS NULL) AS incomplete_rows
FROM catalog_entries
UNION ALL
SELECT 'branches', count(*), count(branch_number) - count(DISTINCT branch_number), count(*) - count(branch_number)
FROM branches
UNION ALL
SELECT 'employees', count(*), count(employee_num) - count(DISTINCT employee_num), count(*) - count(employee_num)
FROM employees
UNION ALL
SELECT 'guests', count(*), count(guest_num) - count(DISTINCT guest_num), count(*) - count(guest_num)
FROM guests
UNION ALL
SELECT 'reservations', count(*), count(reservation_number) - count(DISTINCT reservation_number),
       count(*) FILTER (reservation_number IS NULL OR branch_number IS NULL)
FROM reservations
UNION ALL
SELECT 'rentals', count(*), count(rental_number) - count(DISTINCT rental_number),
       count(*) FILTER (rental_number IS NULL OR start_time IS NULL OR branch_number IS NULL
                        OR room_number IS NULL OR guest_num IS NULL)
FROM rentals
UNION ALL
SELECT 'bills', count(*), count(bill_number) - count(DISTINCT bill_number),
       count(*) FILTER (bill_number IS NULL OR created_time IS NULL OR rental_number IS NULL)
FROM bills
UNION ALL
SELECT 'money_transactions', count(*), count(transaction_number) - count(DISTINCT transaction_number),
       count(*) FILTER (transaction_number IS NULL OR kind IS NULL)
FROM money_transactions
UNION ALL
SELECT 'room_services', count(*), count(service_number) - count(DISTINCT service_number),
       count(*) - count(service_number)
FROM room_services
UNION ALL
SELECT 'inventory_entries', count(*), count(entry_number) - count(DISTINCT entry_number),
       count(*) FILTER (entry_number IS NULL OR entry_time IS NULL OR entry_type IS NULL)
FROM inventory_entries
UNION ALL
SELECT 'inspections', count(*), count(inspection_number) - count(DISTINCT inspection_number),
       count(*) FILTER (inspection_number IS NULL OR inspection_time IS NULL OR description IS NULL
                        OR employee_num IS NULL OR rental_number IS NULL)
FROM inspections
