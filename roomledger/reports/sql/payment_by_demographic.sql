WITH sums AS (
    SELECT bill_number, guest_num, sum(amount) AS billed
    FROM (SELECT bill_number, guest_num, unnest(bill_lines, max_depth := 2) FROM bills)
    GROUP BY ALL
),
genders AS (
    SELECT nationality, count(*) FILTER (gender = 'M') AS male_count,
           count(*) FILTER (gender = 'F') AS female_count
    FROM guests
    GROUP BY ALL
)
SELECT nationality, birth_date,
       (2019 - year(birth_date) - (strftime(birth_date, '%m%d') > '1115')::INT)::INT AS age,
       avg(billed) AS avg_bill, sum(billed) AS total_billed,
       male_count, female_count, male_count + female_count AS guest_count
FROM sums JOIN guests USING (guest_num) JOIN genders USING (nationality)
WHERE male_count > 0 AND female_count > 0
GROUP BY ALL
