WITH entries AS (SELECT * FROM inventory_entries WHERE entry_time <= TIMESTAMP '2019-11-15 11:38:58.380'),
loans AS (
    SELECT service_number, returning_supply_number, unit_price,
           max(entry_time + to_minutes(return_minutes)) AS due_time, coalesce(sum(quantity), 0)::BIGINT AS withdrawn
    FROM entries JOIN catalog_entries ON catalog_number = returning_supply_number
    WHERE entry_type = 'W' AND service_number IS NOT NULL
    GROUP BY ALL
),
settled AS (
    SELECT loans.*,
           coalesce(sum(quantity) FILTER (entry_time <= due_time), 0)::BIGINT AS returned_on_time,
           coalesce(sum(quantity) FILTER (entry_time > due_time), 0)::BIGINT AS returned_late
    FROM loans LEFT JOIN (SELECT * FROM entries WHERE entry_type = 'R') USING (service_number, returning_supply_number)
    GROUP BY ALL
)
SELECT service_number, returning_supply_number, cleaner_num, due_time, withdrawn, returned_on_time, returned_late,
       greatest(withdrawn - returned_on_time - returned_late, 0) AS missing, missing * unit_price AS missing_value
FROM settled LEFT JOIN room_services USING (service_number)
WHERE due_time < TIMESTAMP '2019-11-15 11:38:58.380' AND withdrawn > returned_on_time
