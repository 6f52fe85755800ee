WITH stays AS (
    SELECT unnest(list_distinct([guest_num, guest2_num])) AS guest_num, branch_number
    FROM rentals
    WHERE start_time <= TIMESTAMP '2019-11-15 11:38:58.380'
      AND end_time >= TIMESTAMP '2019-05-15 11:38:58.380'
)
SELECT guest_num, first_name || ' ' || coalesce(middle_name || ' ', '') || last_name AS full_name,
       count(DISTINCT branch_number) AS branch_count, count(*) AS rental_count,
       array_to_string(list_sort(list(DISTINCT branch_number)), ';') AS branch_list
FROM stays JOIN guests USING (guest_num)
GROUP BY 1, 2
HAVING count(DISTINCT branch_number) >= 2
ORDER BY branch_count DESC
