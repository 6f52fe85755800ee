WITH requests AS (
    SELECT DISTINCT request_number, kind, guest_num, paper.* FROM desk_requests WHERE kind IN ('passport', 'visa')
),
held AS (SELECT guest_num, unnest(passports, max_depth := 2) FROM guests),
offered AS (
    SELECT *, (guest_num IN (SELECT guest_num FROM guests)) IS TRUE AS known
    FROM requests WHERE kind = 'passport'
),
new_passports AS (
    SELECT request_number,
           CASE WHEN NOT known THEN 'unknown_guest'
                WHEN passport_number IS NULL THEN 'no_number'
                WHEN passport_number IN (SELECT passport_number FROM held) THEN 'exists'
                WHEN row_number() OVER (PARTITION BY known, passport_number ORDER BY request_number) > 1
                    THEN 'exists' END AS reject,
           guest_num, passport_number, NULL::VARCHAR AS visa_number, expiration_date AS valid_until
    FROM offered
),
stamped AS (
    SELECT q.*, coalesce(h.guest_num, p.guest_num) AS holder, h.visas
    FROM requests q
    LEFT JOIN held h ON h.passport_number = q.passport_number
    LEFT JOIN new_passports p
        ON p.passport_number = q.passport_number AND p.reject IS NULL AND p.request_number < q.request_number
    WHERE q.kind = 'visa'
),
new_visas AS (
    SELECT request_number,
           CASE WHEN holder IS NULL THEN 'unknown_passport'
                WHEN visa_number IS NULL THEN 'no_number'
                WHEN list_contains([v.visa_number FOR v IN visas], visa_number) THEN 'exists'
                WHEN row_number() OVER (
                    PARTITION BY holder, passport_number, visa_number ORDER BY request_number) > 1
                    THEN 'exists' END AS reject,
           holder, passport_number, visa_number, departure_date
    FROM stamped
),
judged AS (SELECT * FROM new_passports UNION ALL SELECT * FROM new_visas),
made AS (SELECT * EXCLUDE (reject) FROM judged WHERE reject IS NULL)
SELECT * FROM (SELECT request_number, reject FROM judged) LEFT JOIN made USING (request_number)
