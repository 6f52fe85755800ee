WITH requests AS (SELECT DISTINCT ON (request_number) * FROM desk_requests WHERE kind = 'purchase_receipt'),
lines AS (SELECT *, unnest(purchase_lines, max_depth := 2) FROM money_transactions WHERE kind = 'purchase'),
judged AS (
    SELECT request_number, e.branch_number, l.supply_number, l.quantity, q.employee_num, buyer_nums,
           CASE WHEN l.line_number IS NULL THEN 'unknown_line'
                WHEN purchase_type IS DISTINCT FROM 'R' THEN 'not_resupply' END AS reject
    FROM requests q
    LEFT JOIN lines l ON l.transaction_number = q.transaction_number AND l.line_number = q.child_number
    LEFT JOIN employees e ON e.employee_num = l.employee_num
),
made AS (
    SELECT request_number,
           (SELECT coalesce(max(entry_number), 0) FROM inventory_entries)
               + row_number() OVER (ORDER BY request_number) AS entry_number,
           branch_number, supply_number, quantity, employee_num AS accountant_num,
           list_aggregate(list_sort(buyer_nums), 'string_agg', ';') AS recorders
    FROM judged WHERE reject IS NULL
)
SELECT * FROM (SELECT request_number, reject FROM judged) LEFT JOIN made USING (request_number)
