WITH rooms AS (SELECT branch_number, unnest(rooms, max_depth := 2) FROM branches),
said AS (SELECT unnest(feedback, max_depth := 2) FROM guests),
tasks AS (SELECT unnest([d.maintenance FOR d IN damages], max_depth := 2) FROM inspections),
changes (request_number, kind, record_key, field, old_value, new_value) AS (
    SELECT request_number, q.kind, transaction_number::VARCHAR, 'amount', t.amount::VARCHAR, q.amount::VARCHAR
    FROM desk_requests q JOIN money_transactions t USING (transaction_number)
    WHERE q.kind = 'set_wage' AND t.kind = 'wage'
    UNION ALL
    SELECT request_number, kind, reservation_number::VARCHAR, 'check_in',
           strftime(check_in, '%Y-%m-%d'), strftime(event_time, '%Y-%m-%d')
    FROM desk_requests JOIN reservations USING (reservation_number)
    WHERE kind = 'set_check_in'
    UNION ALL
    SELECT request_number, kind, child_number::VARCHAR, 'status', t.status, q.status
    FROM desk_requests q JOIN tasks t ON maintenance_number = child_number
    WHERE kind = 'set_maintenance'
    UNION ALL
    SELECT request_number, kind, child_number::VARCHAR, unnest(['status', 'description', 'satisfaction']),
           unnest([f.status, f.description, satisfaction::VARCHAR]),
           unnest([q.status, q.description, quantity::VARCHAR])
    FROM desk_requests q JOIN said f ON feedback_number = child_number
    WHERE kind = 'set_feedback'
    UNION ALL
    SELECT request_number, kind, branch_number || '/' || room_number, 'room_size', room_size, type_code
    FROM desk_requests JOIN rooms USING (branch_number, room_number)
    WHERE kind = 'set_room'
    UNION ALL
    SELECT request_number, q.kind, catalog_number::VARCHAR, 'return_minutes',
           return_minutes::VARCHAR, quantity::VARCHAR
    FROM desk_requests q JOIN catalog_entries USING (catalog_number)
    WHERE q.kind = 'set_supply' AND supply_type = 'R'
    UNION ALL
    SELECT request_number, kind, employee_num::VARCHAR, 'branch_number',
           e.branch_number::VARCHAR, q.branch_number::VARCHAR
    FROM desk_requests q JOIN employees e USING (employee_num)
    WHERE kind = 'set_employee'
)
SELECT kind, record_key, field, old_value, new_value
FROM changes
WHERE new_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, record_key, field ORDER BY request_number DESC) = 1
