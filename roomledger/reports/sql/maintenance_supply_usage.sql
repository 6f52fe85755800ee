WITH found AS (SELECT rental_number, unnest(damages) AS damage FROM inspections)
SELECT r.branch_number, coalesce(e.supply_number, e.returning_supply_number) AS supply_number,
       count(*) AS entry_count, count(DISTINCT rental_number) AS rental_count,
       coalesce(sum(quantity), 0)::BIGINT AS quantity_used
FROM inventory_entries e JOIN room_services USING (service_number) JOIN rentals r USING (rental_number)
WHERE entry_type = 'W' AND coalesce(e.supply_number, e.returning_supply_number) IS NOT NULL
  AND rental_number IN (SELECT rental_number FROM found WHERE damage.maintenance IS NOT NULL)
GROUP BY 1, 2
