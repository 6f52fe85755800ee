WITH ends AS (
    SELECT rental_number, end_time AS old_end_time,
           (SELECT max(period_end)::DATE::TIMESTAMP FROM bills b
            WHERE b.rental_number = r.rental_number AND period_start IS NOT NULL) AS new_end_time
    FROM rentals r
)
SELECT *, old_end_time IS DISTINCT FROM new_end_time AS changed FROM ends
