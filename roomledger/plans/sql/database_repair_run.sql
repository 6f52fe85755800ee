WITH tasks AS (
    SELECT unnest([d.maintenance FOR d IN damages IF d.maintenance IS NOT NULL], max_depth := 2)
    FROM inspections
),
billed AS (
    SELECT rental_number, max(period_end)::DATE::TIMESTAMP AS new_end
    FROM bills WHERE period_start IS NOT NULL GROUP BY ALL
)
SELECT 'task_requestor' AS section, count(*) AS examined, count(employee_nums[1]) AS affected FROM tasks
UNION ALL
SELECT 'task_category', count(*),
       count(*) FILTER (category IN ('Seafood', 'Beverages', 'Dairy', 'Shell fish', 'Produce', 'Meat',
                                     'Cereals', 'Confections', 'Grain', 'Snails', 'Poultry', 'Building'))
FROM tasks
UNION ALL
SELECT 'guest_phones', coalesce(sum(len(phones)), 0)::BIGINT, coalesce(sum(len(phones[4:])), 0)::BIGINT
FROM guests
UNION ALL
SELECT 'employee_phones', coalesce(sum(len(phones)), 0)::BIGINT, coalesce(sum(len(phones[4:])), 0)::BIGINT
FROM employees
UNION ALL
SELECT 'entry_type', count(*), ceil(count(*) * 0.54)::BIGINT FROM inventory_entries
UNION ALL
SELECT 'entry_quantity', count(*), count(*) - count(supply_number) FROM inventory_entries
UNION ALL
SELECT 'transaction_time', count(*), count(*) FILTER (transaction_number IN (SELECT transaction_number FROM bills))
FROM money_transactions
UNION ALL
SELECT 'inspection_room', count(*),
       count(*) FILTER (i.branch_number IS DISTINCT FROM r.branch_number
                        OR i.room_number IS DISTINCT FROM r.room_number)
FROM inspections i LEFT JOIN rentals r USING (rental_number)
UNION ALL
SELECT 'rental_end', count(*), count(*) FILTER (end_time IS DISTINCT FROM new_end)
FROM rentals LEFT JOIN billed USING (rental_number)
