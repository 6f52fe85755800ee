WITH requests AS (SELECT DISTINCT ON (request_number) * FROM desk_requests WHERE kind = 'withdrawal'),
stock AS (
    SELECT branch_number, returning_supply_number AS supply_number,
           if(count(quantity) FILTER (entry_type = 'P') > 0, sum(quantity) FILTER (entry_type IN ('P', 'R')), 0)
               - coalesce(sum(quantity) FILTER (entry_type = 'W'), 0) AS opening
    FROM inventory_entries WHERE branch_number IS NOT NULL AND returning_supply_number IS NOT NULL
    GROUP BY ALL
),
queue AS (
    SELECT e.branch_number, q.catalog_number AS supply_number, quantity,
           sum(quantity) OVER (PARTITION BY e.branch_number, q.catalog_number ORDER BY request_number) AS taken
    FROM requests q
    JOIN employees e ON e.employee_num = q.employee_num
    JOIN catalog_entries c ON c.catalog_number = q.catalog_number
    WHERE supply_type = 'R'
      AND EXISTS (FROM employees a WHERE a.branch_number = e.branch_number AND list_contains(a.job_roles, 'Accountant'))
),
shelves AS (
    SELECT branch_number, supply_number, peak - coalesce(opening, 0) AS need, opening - greatest(peak, 0) AS spare
    FROM stock
    FULL JOIN (SELECT branch_number, supply_number, max(taken) AS peak FROM queue WHERE quantity > 0 GROUP BY ALL)
        USING (branch_number, supply_number)
),
takers AS (
    SELECT *, sum(need) OVER (PARTITION BY supply_number ORDER BY need DESC, branch_number) AS through
    FROM shelves WHERE need > 0
),
givers AS (
    SELECT *, sum(spare) OVER (PARTITION BY supply_number ORDER BY spare DESC, branch_number) AS through
    FROM shelves WHERE spare > 0
),
moves AS (
    SELECT supply_number, t.branch_number AS to_branch, g.branch_number AS from_branch,
           least(t.through, g.through) - greatest(t.through - t.need, g.through - g.spare) AS quantity
    FROM takers t JOIN givers g USING (supply_number)
    UNION ALL
    SELECT supply_number, branch_number, NULL,
           least(need, through - (SELECT coalesce(sum(spare), 0) FROM givers g WHERE g.supply_number = t.supply_number))
    FROM takers t
)
SELECT supply_number, to_branch, from_branch, quantity::BIGINT AS quantity FROM moves WHERE quantity > 0
