WITH stays AS (SELECT *, unnest(list_distinct([guest_num, guest2_num])) AS guest FROM rentals),
billed AS (
    SELECT guest, rental_number, period_end,
           start_time <= TIMESTAMP '2019-11-15 11:38:58.380'
               AND end_time >= TIMESTAMP '2019-05-15 11:38:58.380' AS recent
    FROM stays JOIN bills USING (rental_number)
    WHERE period_start IS NOT NULL AND guest IN (SELECT guest_num FROM guests)
)
SELECT guest AS guest_num, (DATE '2019-11-15' - max(period_end)::DATE)::INT AS days_since,
       array_to_string(list_sort(list(DISTINCT rental_number) FILTER (recent)), ';') AS recent_rentals,
       count(DISTINCT rental_number) FILTER (recent) AS recent_count
FROM billed
GROUP BY guest
HAVING bool_or(recent)
   AND max(period_end) BETWEEN TIMESTAMP '2019-05-15 11:38:58.380' AND TIMESTAMP '2019-11-15 11:38:58.380'
