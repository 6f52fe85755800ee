SELECT branch_number, supply_number, year(entry_time)::INT AS year,
       strftime(entry_time, '%U')::INT + (dayofweek(date_trunc('year', entry_time)) <> 0)::INT AS week,
       entry_time, entry_name AS supply_name, category, sum(quantity)::BIGINT AS quantity_used
FROM inventory_entries JOIN catalog_entries ON catalog_number = supply_number AND kind = 'supply'
WHERE entry_type = 'W'
GROUP BY ALL
