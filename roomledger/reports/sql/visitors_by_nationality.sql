WITH visitors AS (SELECT guest_num AS visitor FROM rentals UNION SELECT guest2_num FROM rentals)
SELECT nationality, count(*) AS guest_count, count(visitor) AS visitor_count,
       avg(2019 - year(birth_date) - (strftime(birth_date, '%m%d') > '1115')::INT) AS average_age
FROM guests LEFT JOIN visitors ON visitor = guest_num
GROUP BY ALL
