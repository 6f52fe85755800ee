WITH stays AS (
    SELECT unnest(list_distinct([guest_num, guest2_num])) AS guest_num, rental_number, branch_number
    FROM rentals
),
first_stays AS (
    SELECT * FROM stays QUALIFY row_number() OVER (PARTITION BY guest_num ORDER BY rental_number) = 1
),
last_stays AS (
    SELECT s.*, b.period_end
    FROM stays s JOIN bills b USING (rental_number)
    WHERE b.period_start IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY s.guest_num ORDER BY b.period_end DESC NULLS LAST, rental_number DESC) = 1
),
latest_passports AS (
    SELECT * FROM (SELECT guest_num, unnest(passports, max_depth := 2) FROM guests)
    QUALIFY row_number() OVER (
        PARTITION BY guest_num ORDER BY expiration_date DESC NULLS LAST, passport_number DESC) = 1
),
papers AS (
    SELECT * FROM (SELECT guest_num, passport_number, unnest(visas, max_depth := 2) FROM latest_passports)
    QUALIFY row_number() OVER (
        PARTITION BY guest_num ORDER BY arrival_date DESC NULLS LAST, visa_number DESC) = 1
)
SELECT guest_num, first_name || ' ' || coalesce(middle_name || ' ', '') || last_name AS full_name,
       (2019 - year(birth_date) - (strftime(birth_date, '%m%d') > '1115')::INT)::INT AS age,
       nationality, email, f.rental_number AS first_rental, f.branch_number AS first_branch,
       l.rental_number AS last_rental, l.branch_number AS last_branch, l.period_end AS last_end,
       (SELECT min(b.rental_number) FROM bills b
        WHERE b.rental_number = f.rental_number
          AND TIMESTAMP '2019-11-15 11:38:58.380' BETWEEN b.period_start AND b.period_end) AS ongoing_rental,
       passport_number AS latest_passport, visa_number AS latest_visa
FROM guests
LEFT JOIN first_stays f USING (guest_num)
LEFT JOIN last_stays l USING (guest_num)
LEFT JOIN papers USING (guest_num)
