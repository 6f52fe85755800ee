WITH lines AS (SELECT transaction_number, unnest(purchase_lines, max_depth := 2) FROM money_transactions)
SELECT transaction_number, line_number, transaction_time AS ordered_at, branch_number, supply_number,
       entry_name AS supply_name, quantity, quantity::BIGINT * unit_price AS line_cost
FROM money_transactions t
LEFT JOIN lines USING (transaction_number)
LEFT JOIN employees USING (employee_num)
LEFT JOIN catalog_entries c ON catalog_number = supply_number AND c.kind = 'supply'
WHERE t.kind = 'purchase' AND purchase_status = 'open'
