WITH tasks AS (
    SELECT rental_number, unnest([d.maintenance FOR d IN damages], max_depth := 2),
           TIMESTAMP '2019-11-15 11:38:58.380' AS instant
    FROM inspections
),
judged AS (
    SELECT *,
           CASE WHEN status = 'Finished' AND finish_time <= instant THEN 'finished'
                WHEN finish_time > instant OR (finish_time IS NULL AND status = 'In Progress') THEN 'running'
           END AS progress
    FROM tasks
    WHERE start_time <= instant
)
SELECT maintenance_number, branch_number, category, progress, j.start_time,
       date_diff('microsecond', j.start_time, CASE progress WHEN 'finished' THEN finish_time ELSE instant END)
           / 3.6e9 AS elapsed_hours
FROM judged j LEFT JOIN rentals USING (rental_number)
WHERE progress IS NOT NULL AND elapsed_hours > 72
