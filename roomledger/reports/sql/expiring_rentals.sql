SELECT DISTINCT r.rental_number, b.period_end, r.branch_number::VARCHAR || r.room_number AS room_code,
       r.end_time AS expected_end,
       date_diff('hour', b.period_end, TIMESTAMP '2017-07-30 11:03:04.137')::INT AS remaining_hours,
       g.guest_num, first_name || ' ' || coalesce(middle_name || ' ', '') || last_name AS full_name
FROM bills b JOIN rentals r USING (rental_number) JOIN guests g ON g.guest_num = r.guest_num
WHERE b.period_start IS NOT NULL
  AND b.period_end BETWEEN TIMESTAMP '2017-07-27 11:03:04.137' AND TIMESTAMP '2017-07-30 11:03:04.137'
