WITH daily AS (
    SELECT entry_name AS supply_name, entry_time::DATE AS entered_on,
           sum(coalesce(quantity, 0)
               * CASE entry_type WHEN 'P' THEN 1 WHEN 'R' THEN 1 WHEN 'W' THEN -1 ELSE 0 END) AS change
    FROM inventory_entries
    JOIN catalog_entries ON catalog_number = coalesce(supply_number, returning_supply_number)
    WHERE kind = 'supply'
    GROUP BY ALL
),
spans AS (
    SELECT supply_name, min(entered_on) AS first_day,
           (SELECT max(entry_time)::DATE + 6 FROM inventory_entries) AS last_day
    FROM daily
    GROUP BY supply_name
),
calendar AS (
    SELECT supply_name, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS closed_on
    FROM spans
),
closing AS (
    SELECT c.supply_name, closed_on, sum(change)::BIGINT AS stock
    FROM calendar c JOIN daily d ON d.supply_name IS NOT DISTINCT FROM c.supply_name AND entered_on <= closed_on
    WHERE dayofweek(closed_on) = 6
    GROUP BY ALL
)
SELECT supply_name, count(*) AS week_count, avg(stock) AS avg_stock, min(stock) AS min_stock,
       arg_max(stock, closed_on) AS last_stock
FROM closing
GROUP BY ALL
