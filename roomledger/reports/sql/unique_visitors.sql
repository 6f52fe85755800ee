WITH stays AS (SELECT unnest(list_distinct([guest_num, guest2_num])) AS guest_num FROM rentals)
SELECT guest_num, first_name || ' ' || coalesce(middle_name || ' ', '') || last_name AS full_name,
       nationality, count(*) AS rental_count
FROM stays JOIN guests USING (guest_num)
GROUP BY ALL
