SELECT entry_number, entry_type, quantity AS old_quantity,
       CASE WHEN supply_number IS NULL AND returning_supply_number IS NULL THEN NULL
            WHEN supply_number IS NULL THEN 7
            ELSE quantity END::BIGINT * (1 + (entry_type = 'R')::INT) AS new_quantity
FROM inventory_entries
