WITH actions AS (SELECT catalog_number, entry_name FROM catalog_entries WHERE kind = 'action'),
requests AS (
    SELECT DISTINCT request_number, kind, service_number,
           coalesce(catalog_number, (
               SELECT min(a.catalog_number) FROM actions a
               WHERE q.kind = 'requested_action'
                 AND lower(rtrim(a.entry_name, ' ')) = lower(rtrim(q.item_name, ' ')))) AS action_number
    FROM desk_requests q
    WHERE kind IN ('requested_action', 'routine_action')
),
judged AS (
    SELECT request_number,
           CASE WHEN a.catalog_number IS NULL THEN 'unknown_action'
                WHEN s.service_number IS NULL THEN 'unknown_service'
                WHEN list_contains(s.action_numbers, action_number) THEN 'already_logged'
                WHEN row_number() OVER (
                    PARTITION BY s.service_number, action_number ORDER BY request_number) > 1
                    THEN 'already_logged' END AS reject,
           s.service_number, action_number, entry_name AS action_name, bill_number, line_number
    FROM requests q
    LEFT JOIN actions a ON a.catalog_number = action_number
    LEFT JOIN room_services s ON s.service_number = q.service_number AND s.origin || '_action' = q.kind
),
made AS (SELECT * EXCLUDE (reject) FROM judged WHERE reject IS NULL)
SELECT * FROM (SELECT request_number, reject FROM judged) LEFT JOIN made USING (request_number)
