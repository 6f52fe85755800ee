WITH used AS (
    SELECT rental_number, coalesce(supply_number, returning_supply_number) AS supply,
           sum(quantity)::BIGINT AS quantity_used,
           count(DISTINCT [supply_number, returning_supply_number]) AS namings
    FROM inventory_entries JOIN room_services USING (service_number)
    WHERE entry_type = 'W'
    GROUP BY ALL
),
lines AS (
    SELECT rental_number, sum(amount) AS billed
    FROM (SELECT rental_number, unnest(bill_lines, max_depth := 2) FROM bills)
    GROUP BY ALL
),
periods AS (
    SELECT rental_number, max(period_start) AS last_period_start, count(*) AS period_count
    FROM bills
    WHERE period_start IS NOT NULL
    GROUP BY ALL
)
SELECT rental_number, supply AS supply_number, last_period_start, deposit,
       len(list_distinct([guest_num, guest2_num]))::INT AS guest_count, quantity_used, billed,
       billed * period_count AS billed_weighted, quantity_used * guest_count AS quantity_weighted,
       guest_count * namings AS guests_weighted
FROM rentals
JOIN used USING (rental_number)
JOIN lines USING (rental_number)
JOIN periods USING (rental_number)
WHERE supply IS NOT NULL
