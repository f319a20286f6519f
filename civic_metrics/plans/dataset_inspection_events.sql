-- Completed inspections of reported cases, once per live event they spawned.
WITH ev AS (SELECT DISTINCT * FROM case_events)
SELECT c.case_number AS numstring, c.location, i.inspected_at AS d_insp, e.event_name AS eventname
FROM inspections i
JOIN cases c ON c.case_id = i.case_id
JOIN ev e ON e.spawn_id = i.inspection_id AND e.spawn_type = 1
WHERE c.is_deleted = 0 AND i.is_deleted = 0 AND e.is_deleted = 0
  AND c.descr NOT ILIKE '%###TEST###$' AND i.is_complete = 1 AND c.division_id = 3
