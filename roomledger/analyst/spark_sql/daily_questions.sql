-- name: staff_list
SELECT * FROM employee_details;

-- name: wages_of_week
SELECT transaction_number, employee_num, branch_number, full_name(first_name, middle_name, last_name) AS full_name,
       daily_wage, amount, transaction_time
FROM money_transactions JOIN employees USING (employee_num)
WHERE kind = 'wage' AND branch_number = :branch
  AND year(transaction_time) = :year AND week_number(date(transaction_time)) = :week;

-- name: guests_last_seen_here
SELECT * FROM guest_profile WHERE last_branch = :branch;

-- name: guests_who_just_left
SELECT * FROM guest_profile
WHERE array_contains(:nearby_branches, last_branch) AND last_end BETWEEN :as_of - INTERVAL 4 MONTHS AND :as_of
ORDER BY last_end DESC;

-- name: guests_in_house
SELECT room_code(branch_number, room_number) AS room_code, rental_number, guest_num,
       full_name(first_name, middle_name, last_name) AS full_name, age(birth_date, date(:as_of)) AS age
FROM rentals JOIN guests USING (guest_num)
WHERE branch_number = :branch AND :as_of BETWEEN start_time AND end_time;

-- name: branch_supplies
SELECT * FROM supply_summary WHERE branch_number = :branch ORDER BY supply_number;

-- name: supplies_used_in_week
SELECT * FROM weekly_supply_usage
WHERE branch_number = :branch AND year = :year AND week = :week
ORDER BY quantity_used DESC;

-- name: rooms_to_give_out
SELECT * FROM room_status
WHERE branch_number = :branch AND occupancy = 'Free' AND reservation = 'Not Reserved'
ORDER BY room_number;

-- name: bills_by_demographic
SELECT * FROM payment_by_demographic;

-- name: typical_highest_payment
SELECT nationality, avg(max_payment) AS avg_max_payment FROM monthly_payment_by_nationality
WHERE year BETWEEN :first_year AND :year
GROUP BY nationality;

-- name: typical_payment
SELECT nationality, avg(avg_payment) AS avg_payment FROM monthly_payment_by_nationality
WHERE year BETWEEN :first_year AND :year
GROUP BY nationality;

-- name: rentals_by_month
SELECT * FROM monthly_rental_frequency ORDER BY year, month;

-- name: services_in_room
SELECT * FROM room_service_detail WHERE room_code = room_code(:branch, :room);

-- name: rentals_by_branch
SELECT * FROM branch_rental_summary ORDER BY branch_number;

-- name: latest_maintenance
SELECT * FROM inspection_maintenance
WHERE branch_number = :branch AND maintenance_number IS NOT NULL
ORDER BY start_time DESC;

-- name: largest_payments
SELECT * FROM top_monthly_transactions
WHERE branch_number = :branch AND year = :year AND month = :month
ORDER BY ranking;

-- name: supplies_of_rentals
SELECT * FROM rental_supply_usage WHERE array_contains(:chosen_rentals, rental_number);

-- name: one_reservation
SELECT * FROM reservation_details WHERE reservation_number = :reservation;

-- name: contact_list
SELECT * FROM branch_contacts;

-- name: feedback_of_guest
SELECT * FROM guest_feedback WHERE guest_num = :guest ORDER BY created_time DESC;
