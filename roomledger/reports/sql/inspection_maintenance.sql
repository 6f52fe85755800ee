WITH found AS (SELECT inspection_number, unnest(damages) AS damage FROM inspections)
SELECT inspection_number, damage.damage_number, rental_number, employee_num AS inspector_num, r.branch_number,
       coalesce(r.branch_number::VARCHAR || r.room_number, '0') AS room_code,
       damage.maintenance.maintenance_number, damage.maintenance.status, damage.maintenance.category,
       damage.maintenance.description, damage.maintenance.start_time, damage.maintenance.finish_time
FROM inspections LEFT JOIN found USING (inspection_number) LEFT JOIN rentals r USING (rental_number)
