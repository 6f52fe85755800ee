SELECT inspection_number, r.branch_number, r.room_number,
       r.branch_number IS DISTINCT FROM i.branch_number
           OR r.room_number IS DISTINCT FROM i.room_number AS changed
FROM inspections i LEFT JOIN rentals r USING (rental_number)
