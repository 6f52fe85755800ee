WITH requests AS (SELECT DISTINCT ON (request_number) * FROM desk_requests WHERE kind = 'withdrawal'),
accountants AS (
    SELECT branch_number, min(employee_num) AS accountant_num
    FROM employees WHERE list_contains(job_roles, 'Accountant') GROUP BY ALL
),
stock AS (
    SELECT branch_number, returning_supply_number AS catalog_number,
           if(count(quantity) FILTER (entry_type = 'P') > 0, sum(quantity) FILTER (entry_type IN ('P', 'R')), 0)
               - coalesce(sum(quantity) FILTER (entry_type = 'W'), 0) AS opening
    FROM inventory_entries
    GROUP BY ALL
),
judged AS (
    SELECT request_number, q.catalog_number, quantity, e.branch_number, accountant_num,
           list_distinct(list_append(coalesce(helper_nums, []), q.employee_num)) AS recorders,
           CASE WHEN e.employee_num IS NULL THEN 'unknown_employee'
                WHEN accountant_num IS NULL THEN 'no_accountant'
                WHEN supply_type IS DISTINCT FROM 'R' THEN 'unknown_supply' END AS reject
    FROM requests q
    LEFT JOIN employees e ON e.employee_num = q.employee_num
    LEFT JOIN accountants a ON a.branch_number = e.branch_number
    LEFT JOIN catalog_entries c ON c.catalog_number = q.catalog_number
),
posted AS (
    SELECT *,
           (SELECT coalesce(max(entry_number), 0) FROM inventory_entries)
               + row_number() OVER (ORDER BY request_number) AS entry_number,
           (coalesce(opening, 0) - coalesce(sum(quantity) OVER (
               PARTITION BY branch_number, catalog_number ORDER BY request_number
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))::BIGINT AS on_hand
    FROM judged LEFT JOIN stock USING (branch_number, catalog_number)
    WHERE reject IS NULL
),
made AS (
    SELECT request_number, entry_number, branch_number, accountant_num, on_hand,
           quantity <= on_hand AS enough_stock, len(recorders)::INT AS recorder_count
    FROM posted
)
SELECT * FROM (SELECT request_number, reject FROM judged) LEFT JOIN made USING (request_number)
