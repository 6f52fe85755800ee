-- A table function only filters by its arguments. Catalyst then makes a lateral call of it one join, whereas an
-- aggregate or limit above the filter would take a second pass over the calls.

-- name: age
-- Completed years. Someone born on 29 February gets older on 1 March in other years.
CREATE OR REPLACE TEMPORARY FUNCTION age(born DATE, on_day DATE) RETURNS INT
RETURN year(on_day) - year(born) - int(month(born) * 100 + day(born) > month(on_day) * 100 + day(on_day));

-- name: full_name
-- Null without a first or last name.
CREATE OR REPLACE TEMPORARY FUNCTION full_name(given STRING, middle STRING, family STRING) RETURNS STRING
RETURN given || coalesce(' ' || middle, '') || ' ' || family;

-- name: room_code
-- Branch digits followed by room digits.
CREATE OR REPLACE TEMPORARY FUNCTION room_code(branch BIGINT, room INT) RETURNS STRING
RETURN string(branch) || string(room);

-- name: week_number
-- Weeks start on Sunday, and week 1 holds 1 January.
CREATE OR REPLACE TEMPORARY FUNCTION week_number(on_day DATE) RETURNS INT
RETURN int((dayofyear(on_day) - dayofweek(on_day) + 13) DIV 7);

-- name: same_label
-- Equality whatever the case and trailing blanks.
CREATE OR REPLACE TEMPORARY FUNCTION same_label(one STRING, other STRING) RETURNS BOOLEAN
RETURN one COLLATE UTF8_LCASE_RTRIM = other COLLATE UTF8_LCASE_RTRIM;

-- name: current_rental
-- The highest rental of a guest whose dates enclose the day.
CREATE OR REPLACE TEMPORARY FUNCTION current_rental(guest BIGINT, on_day DATE) RETURNS TABLE
RETURN SELECT rental_number
       FROM (SELECT guest_num, stay_day, max(rental_number) AS rental_number FROM stay_days GROUP BY ALL)
       WHERE guest_num = guest AND stay_day = on_day;

-- name: open_bill
-- The bill of a rental's earliest period that holds the moment.
-- BETWEEN would compute the moment below the filter, and so pair every call with every period.
CREATE OR REPLACE TEMPORARY FUNCTION open_bill(rental BIGINT, moment TIMESTAMP_NTZ) RETURNS TABLE
RETURN SELECT bill_number FROM open_periods
       WHERE rental_number = rental AND open_month = trunc(date(moment), 'month')
         AND opens <= moment AND moment <= closes;

-- name: last_bill_line
-- A bill's highest line number, 1 if it has no lines.
CREATE OR REPLACE TEMPORARY FUNCTION last_bill_line(bill BIGINT) RETURNS TABLE
RETURN SELECT coalesce(array_max(bill_lines.line_number), 1) AS last_line FROM bills WHERE bill_number = bill;

-- name: branch_of_employee
CREATE OR REPLACE TEMPORARY FUNCTION branch_of_employee(employee BIGINT) RETURNS TABLE
RETURN SELECT branch_number FROM employees WHERE employee_num = employee;

-- name: accountant_of_branch
CREATE OR REPLACE TEMPORARY FUNCTION accountant_of_branch(branch BIGINT) RETURNS TABLE
RETURN SELECT accountant_num
       FROM (SELECT branch_number, min(employee_num) AS accountant_num FROM employees
             WHERE array_contains(job_roles, 'Accountant') GROUP BY ALL)
       WHERE branch_number = branch;

-- name: stock_on_hand
CREATE OR REPLACE TEMPORARY FUNCTION stock_on_hand(supply BIGINT, branch BIGINT) RETURNS TABLE
RETURN SELECT on_hand FROM returning_stock_on_hand WHERE returning_supply_number = supply AND branch_number = branch;

-- name: first_phones
-- The three lowest phone numbers of a guest.
CREATE OR REPLACE TEMPORARY FUNCTION first_phones(guest BIGINT) RETURNS TABLE
RETURN SELECT phone FROM (SELECT guest_num, explode(slice(sort_array(phones), 1, 3)) AS phone FROM guests)
       WHERE guest_num = guest;

-- name: branches_in_province
CREATE OR REPLACE TEMPORARY FUNCTION branches_in_province(area STRING) RETURNS TABLE
RETURN SELECT branch_number, branch_name, email, district, employee_count FROM branch_headcount
       WHERE province COLLATE UTF8_LCASE_RTRIM = area COLLATE UTF8_LCASE_RTRIM;

-- name: guests_of_rental
CREATE OR REPLACE TEMPORARY FUNCTION guests_of_rental(rental BIGINT) RETURNS TABLE
RETURN SELECT * EXCEPT (rental_number) FROM rental_guest_list WHERE rental_number = rental;

-- name: rentals_of_guest
CREATE OR REPLACE TEMPORARY FUNCTION rentals_of_guest(guest BIGINT) RETURNS TABLE
RETURN SELECT * EXCEPT (guest_num) FROM guest_rental_history WHERE guest_num = guest;

-- name: services_of_rental
CREATE OR REPLACE TEMPORARY FUNCTION services_of_rental(rental BIGINT) RETURNS TABLE
RETURN SELECT * EXCEPT (rental_number) FROM rental_service_actions WHERE rental_number = rental;

-- name: payments_of_rental
CREATE OR REPLACE TEMPORARY FUNCTION payments_of_rental(rental BIGINT) RETURNS TABLE
RETURN SELECT * EXCEPT (rental_number) FROM rental_bill_payments WHERE rental_number = rental;

-- name: top_wage_of_branch
CREATE OR REPLACE TEMPORARY FUNCTION top_wage_of_branch(branch BIGINT) RETURNS TABLE
RETURN SELECT * EXCEPT (branch_number) FROM top_wage_by_branch WHERE branch_number = branch;
