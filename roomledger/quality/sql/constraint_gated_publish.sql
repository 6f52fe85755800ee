WITH lines AS (SELECT bill_number, unnest(bill_lines) AS line FROM bills),
tasks AS (
    SELECT list_min(damage.maintenance.employee_nums) AS requestor
    FROM (SELECT unnest(damages) AS damage FROM inspections)
    WHERE damage.maintenance IS NOT NULL
),
judged AS (
    SELECT 'branches' AS table_name,
           CASE WHEN row_number() OVER (PARTITION BY branch_name ORDER BY branch_number) > 1
                THEN 'branch_name_unique' END AS broken
    FROM branches
    UNION ALL
    SELECT 'lines',
           CASE WHEN row_number() OVER (PARTITION BY bill_number, line.line_time ORDER BY line.line_number) > 1
                THEN 'line_time_unique' END
    FROM lines
    UNION ALL
    SELECT 'tasks',
           CASE WHEN requestor IS NULL THEN 'requestor_required'
                WHEN requestor NOT IN (SELECT employee_num FROM employees) THEN 'requestor_known' END
    FROM tasks
),
rules(rule_name, table_name) AS (
    VALUES ('branch_name_unique', 'branches'), ('line_time_unique', 'lines'),
           ('requestor_required', 'tasks'), ('requestor_known', 'tasks')
),
figures AS (
    SELECT rule_name, count(j.table_name) AS all_rows, count(j.table_name) - count(broken) AS sound_rows,
           count(*) FILTER (broken = rule_name) AS violations, (SELECT count(broken) = 0 FROM judged) AS all_sound
    FROM rules r LEFT JOIN judged j ON j.table_name = r.table_name
    GROUP BY rule_name
)
SELECT 'screened' AS attempt, rule_name, sound_rows AS offered_rows, 0::BIGINT AS violations, true AS published,
       sound_rows AS visible_rows
FROM figures
UNION ALL
SELECT 'full', rule_name, all_rows, violations, all_sound, sound_rows FROM figures
