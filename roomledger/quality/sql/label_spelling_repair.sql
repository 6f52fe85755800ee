WITH found AS (
    SELECT 'nationality' AS field, nationality AS spelling FROM guests
    UNION ALL
    SELECT 'feedback_status', unnest(feedback).status FROM guests
    UNION ALL
    SELECT 'province', province FROM branches
    UNION ALL
    SELECT 'task_category', unnest(damages).maintenance.category FROM inspections
),
counted AS (SELECT field, spelling, count(*) AS spelling_count FROM found WHERE spelling IS NOT NULL GROUP BY ALL)
SELECT field, spelling,
       rtrim(first_value(spelling) OVER (alike ORDER BY spelling_count DESC, spelling), ' ') AS label,
       spelling_count, (sum(spelling_count) OVER alike)::BIGINT AS group_count
FROM counted
WINDOW alike AS (PARTITION BY field, lower(rtrim(spelling, ' ')))
