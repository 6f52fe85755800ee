WITH stays AS (SELECT *, unnest(list_distinct([guest_num, guest2_num])) AS guest FROM rentals)
SELECT guest AS guest_num, rental_number, rental_type, deposit, start_time, end_time,
       date_diff('month', start_time, end_time)::INT AS duration_months,
       branch_number::VARCHAR || room_number AS room_code
FROM stays
WHERE guest IN (SELECT guest_num FROM guests)
