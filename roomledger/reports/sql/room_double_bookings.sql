SELECT a.rental_number AS rental_a, b.rental_number AS rental_b, branch_number, room_number,
       greatest(a.start_time, b.start_time) AS overlap_start, least(a.end_time, b.end_time) AS overlap_end
FROM rentals a JOIN rentals b USING (branch_number, room_number)
WHERE a.rental_number < b.rental_number
  AND a.start_time <= a.end_time AND b.start_time <= b.end_time
  AND a.start_time <= b.end_time AND b.start_time <= a.end_time
