WITH used AS (
    SELECT branch_number, catalog_number, entry_name, category, sum(quantity)::BIGINT AS quantity_used
    FROM inventory_entries
    JOIN catalog_entries ON catalog_number = coalesce(supply_number, returning_supply_number)
    WHERE kind = 'supply' AND entry_type = 'W' AND branch_number IS NOT NULL AND quantity IS NOT NULL
    GROUP BY ALL
)
SELECT branch_number,
       (row_number() OVER (
           PARTITION BY branch_number ORDER BY quantity_used DESC, catalog_number))::INT AS ranking,
       catalog_number AS supply_number, entry_name AS supply_name, category, quantity_used
FROM used
QUALIFY ranking <= 5
