WITH RECURSIVE requests AS (SELECT DISTINCT ON (request_number) * FROM desk_requests WHERE kind = 'withdrawal'),
stock AS (
    SELECT branch_number, returning_supply_number AS supply_number,
           if(count(quantity) FILTER (entry_type = 'P') > 0, sum(quantity) FILTER (entry_type IN ('P', 'R')), 0)
               - coalesce(sum(quantity) FILTER (entry_type = 'W'), 0) AS opening
    FROM inventory_entries
    GROUP BY ALL
),
judged AS (
    SELECT request_number, q.catalog_number AS supply_number, quantity, e.branch_number,
           CASE WHEN e.employee_num IS NULL THEN 'unknown_employee'
                WHEN NOT EXISTS (
                    FROM employees a WHERE a.branch_number = e.branch_number AND list_contains(a.job_roles, 'Accountant')
                ) THEN 'no_accountant'
                WHEN supply_type IS DISTINCT FROM 'R' THEN 'unknown_supply' END AS reject
    FROM requests q
    LEFT JOIN employees e ON e.employee_num = q.employee_num
    LEFT JOIN catalog_entries c ON c.catalog_number = q.catalog_number
),
queue AS (
    SELECT request_number, branch_number, supply_number, quantity,
           row_number() OVER (PARTITION BY branch_number, supply_number ORDER BY request_number) AS turn
    FROM judged WHERE reject IS NULL
),
shelves AS (
    SELECT branch_number, supply_number, turn, coalesce(opening, 0)::BIGINT AS stock_before
    FROM queue LEFT JOIN stock USING (branch_number, supply_number) WHERE turn = 1
    UNION ALL
    SELECT branch_number, supply_number, turn + 1,
           stock_before - if(quantity <= greatest(stock_before, 0), quantity, 0)
    FROM shelves JOIN queue USING (branch_number, supply_number, turn)
),
served AS (
    SELECT *, coalesce(quantity > greatest(stock_before, 0), false) AS is_short
    FROM queue JOIN shelves USING (branch_number, supply_number, turn)
)
SELECT request_number, if(is_short, 'short_stock', NULL) AS reject,
       if(is_short, NULL, (SELECT coalesce(max(entry_number), 0) FROM inventory_entries)
           + row_number() OVER (PARTITION BY is_short ORDER BY request_number)) AS entry_number,
       branch_number, supply_number, quantity, stock_before,
       stock_before - if(is_short, 0, coalesce(quantity, 0)) AS stock_after
FROM served
UNION ALL BY NAME
SELECT request_number, reject FROM judged WHERE reject IS NOT NULL
