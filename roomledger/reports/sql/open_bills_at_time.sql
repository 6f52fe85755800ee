WITH staying AS (
    SELECT unnest(list_distinct([guest_num, guest2_num])) AS guest_num, rental_number
    FROM rentals
    WHERE DATE '2019-11-15' BETWEEN start_time::DATE AND end_time::DATE
),
open_bills AS (
    SELECT rental_number, bill_number, coalesce(list_max([l.line_number FOR l IN bill_lines]), 1) AS last_line
    FROM bills
    WHERE TIMESTAMP '2019-11-15 11:38:58.380' BETWEEN period_start AND period_end
    QUALIFY row_number() OVER (PARTITION BY rental_number ORDER BY period_start, bill_number) = 1
)
SELECT guest_num, rental_number, bill_number, last_line
FROM staying LEFT JOIN open_bills USING (rental_number)
