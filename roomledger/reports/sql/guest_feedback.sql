SELECT feedback_number, guest_num, created_time, f.status AS raw_status,
       CASE f.status WHEN 'I' THEN 'Ignored' WHEN 'H' THEN 'High Priority' WHEN 'L' THEN 'Low Priority'
                     WHEN 'R' THEN 'Reviewed' ELSE 'Unknown' END AS status,
       satisfaction, description, employee_num
FROM (SELECT guest_num, unnest(feedback, max_depth := 2) FROM guests) f
ORDER BY created_time DESC NULLS LAST
