SELECT reservation_number, unnest(room_numbers) AS room_number, branch_number, created_time, check_in,
       check_out, proposed_deposit, proposed_price,
       first_name || ' ' || coalesce(middle_name || ' ', '') || last_name AS full_name,
       contact, guest_num, manager_num
FROM reservations
