SELECT year(check_in)::INT AS year, month(check_in)::INT AS month, count(*) AS reservation_count,
       coalesce(sum(len(room_numbers)), 0)::BIGINT AS room_count,
       (rank() OVER (ORDER BY count(*) DESC))::INT AS month_rank
FROM reservations
WHERE check_in IS NOT NULL
GROUP BY 1, 2
