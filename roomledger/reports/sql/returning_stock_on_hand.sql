WITH sums AS (
    SELECT branch_number, returning_supply_number, count(quantity) FILTER (entry_type = 'P') AS purchases,
           coalesce(sum(quantity) FILTER (entry_type = 'P'), 0)::BIGINT AS purchased,
           coalesce(sum(quantity) FILTER (entry_type = 'R'), 0)::BIGINT AS returned,
           coalesce(sum(quantity) FILTER (entry_type = 'W'), 0)::BIGINT AS withdrawn
    FROM inventory_entries
    WHERE branch_number IS NOT NULL AND returning_supply_number IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (purchases),
       CASE WHEN purchases = 0 THEN -withdrawn ELSE purchased + returned - withdrawn END AS on_hand
FROM sums
