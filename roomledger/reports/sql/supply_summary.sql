WITH by_type AS (
    SELECT supply_number, entry_type, sum(quantity) AS quantity FROM inventory_entries GROUP BY ALL
),
whole_chain AS (
    SELECT supply_number, (p.quantity + r.quantity - w.quantity)::BIGINT AS chain_on_hand
    FROM by_type p JOIN by_type r USING (supply_number) JOIN by_type w USING (supply_number)
    WHERE p.entry_type = 'P' AND r.entry_type = 'R' AND w.entry_type = 'W'
)
SELECT branch_number, supply_number, count(*) AS entry_count, sum(quantity)::BIGINT AS quantity_moved,
       chain_on_hand, entry_name AS supply_name, supply_type, unit_price, category, return_minutes
FROM inventory_entries
JOIN whole_chain USING (supply_number)
JOIN branches USING (branch_number)
JOIN catalog_entries ON catalog_number = supply_number AND kind = 'supply'
GROUP BY ALL
