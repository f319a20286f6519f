-- Inspection-spawned events of reported cases per month of the inspection, inside the window.
WITH ev AS (SELECT DISTINCT * FROM case_events)
SELECT CAST(date_trunc('month', i.inspected_at) AS DATE) AS month, count(*) AS inspections
FROM inspections i
JOIN cases c ON c.case_id = i.case_id
JOIN ev e ON e.spawn_id = i.inspection_id AND e.spawn_type = 1
WHERE c.is_deleted = 0 AND i.is_deleted = 0 AND e.is_deleted = 0
  AND c.descr NOT ILIKE '%###TEST###$' AND i.is_complete = 1 AND c.division_id = 3
  AND i.inspected_at >= TIMESTAMP '2010-01-01 00:00:00'
  AND i.inspected_at <= TIMESTAMP '2016-06-30 00:00:00'
GROUP BY 1
