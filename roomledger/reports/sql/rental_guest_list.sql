WITH stays AS (SELECT rental_number, unnest(list_distinct([guest_num, guest2_num])) AS guest_num FROM rentals)
SELECT rental_number, guest_num,
       first_name || ' ' || coalesce(middle_name || ' ', '') || last_name AS full_name,
       (2019 - year(birth_date) - (strftime(birth_date, '%m%d') > '1115')::INT)::INT AS age,
       profession, nationality, email, list_aggregate(list_sort(phones), 'string_agg', ';') AS phones
FROM stays JOIN guests USING (guest_num)
