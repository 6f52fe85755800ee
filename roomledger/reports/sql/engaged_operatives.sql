WITH tasks AS (SELECT unnest([d.maintenance FOR d IN damages], max_depth := 2) FROM inspections)
SELECT catalog_number AS operative_num, entry_name AS operative_name,
       count(*) AS task_count, max(start_time) AS last_start
FROM catalog_entries JOIN tasks ON list_contains(operative_nums, catalog_number)
WHERE kind = 'operative'
GROUP BY ALL
