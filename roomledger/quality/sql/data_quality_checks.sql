SELECT 'guest_phones' AS check_name, guest_num::VARCHAR AS item, len(phones) AS figure
FROM guests WHERE len(phones) > 3
UNION ALL
SELECT 'employee_phones', employee_num::VARCHAR, len(phones) FROM employees WHERE len(phones) > 3
UNION ALL
SELECT 'accountants', branch_number::VARCHAR, count(*)
FROM employees WHERE list_contains(job_roles, 'Accountant') GROUP BY 2
UNION ALL
SELECT 'entry_types', entry_type, count(*) FROM inventory_entries GROUP BY 2
UNION ALL
SELECT 'withdrawn', supply_number::VARCHAR, coalesce(sum(quantity), 0)::BIGINT
FROM inventory_entries WHERE entry_type = 'W' GROUP BY 2
UNION ALL
SELECT 'bill_transactions', year(transaction_time)::VARCHAR, count(*)
FROM bills JOIN money_transactions USING (transaction_number) GROUP BY 2
UNION ALL
SELECT 'room_mismatch', r.branch_number::VARCHAR, count(*)
FROM inspections i JOIN rentals r USING (rental_number)
WHERE (i.branch_number = r.branch_number AND i.room_number = r.room_number) IS NOT TRUE GROUP BY 2
UNION ALL
SELECT 'task_categories', damage.maintenance.category, count(*)
FROM (SELECT unnest(damages) AS damage FROM inspections) WHERE damage.maintenance IS NOT NULL GROUP BY 2
