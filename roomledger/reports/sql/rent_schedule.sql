WITH latest AS (
    SELECT rental_number, period_end, period_fee
    FROM bills
    WHERE period_start IS NOT NULL AND period_end IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rental_number ORDER BY period_end DESC, bill_number DESC) = 1
),
entered AS (
    SELECT rental_number, end_time, coalesce(period_fee, 6000)::DECIMAL(19, 4) AS fee,
           unnest(generate_series(
               coalesce(period_end, start_time), TIMESTAMP '2019-11-15 11:38:58.380', INTERVAL 30 DAY
           )) AS period_start
    FROM rentals LEFT JOIN latest USING (rental_number)
    WHERE rental_type = 'M'
)
SELECT rental_number, period_start, period_start + INTERVAL 30 DAY AS period_end, fee
FROM entered
WHERE end_time IS NULL OR period_start < end_time
