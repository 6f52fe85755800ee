SELECT rental_number, bill_number, coalesce(list_max([l.line_number FOR l IN bill_lines]), 1) AS last_line
FROM bills
WHERE TIMESTAMP '2019-11-15 11:38:58.380' BETWEEN period_start AND period_end
QUALIFY row_number() OVER (PARTITION BY rental_number ORDER BY period_start, bill_number) = 1
