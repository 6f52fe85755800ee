WITH tasks AS (
    SELECT coalesce(list_min(damage.maintenance.employee_nums), employee_num) AS requestor_num
    FROM (SELECT employee_num, unnest(damages) AS damage FROM inspections)
    WHERE damage.maintenance IS NOT NULL
),
counted AS (
    SELECT count(*) AS record_count,
           count(requestor_num) AS named,
           count(requestor_num) - count(employee_num) AS strangers
    FROM tasks LEFT JOIN employees ON employee_num = requestor_num
),
outcome AS (SELECT *, CASE WHEN strangers = 0 THEN named ELSE 0 END AS filled_count FROM counted)
SELECT 'add' AS step, 0::BIGINT AS misfits, record_count, 0::BIGINT AS filled_count FROM outcome
UNION ALL
SELECT 'fill', strangers, record_count, filled_count FROM outcome
UNION ALL
SELECT 'require', record_count - filled_count, record_count, filled_count FROM outcome
