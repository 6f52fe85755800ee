WITH lines AS (SELECT bill_number, unnest(bill_lines, max_depth := 2) FROM bills),
typed AS (
    SELECT amount,
           CASE WHEN EXISTS (
                    SELECT 1 FROM room_services s
                    WHERE s.bill_number = l.bill_number AND s.line_number = l.line_number) THEN 'service'
                WHEN item_name = 'Rental Fee' THEN 'rent'
                WHEN item_name LIKE 'Utility Cost%' THEN 'utility'
                WHEN item_name LIKE 'Property Damage Fee%' THEN 'damage'
                ELSE 'other' END AS charge_type
    FROM lines l
)
SELECT charge_type, count(*) AS line_count, sum(amount) AS total_amount, avg(amount) AS avg_amount
FROM typed
GROUP BY ALL
