WITH changes AS (
    SELECT start_time AS moment, true AS is_start FROM rentals
    UNION ALL
    SELECT end_time, false FROM rentals
)
SELECT year(moment)::INT AS year, month(moment)::INT AS month,
       count(*) FILTER (is_start) AS started, count(*) FILTER (NOT is_start) AS ended,
       count(*) FILTER (is_start) - count(*) FILTER (NOT is_start) AS difference
FROM changes
GROUP BY ALL
