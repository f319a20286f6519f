-- Hearings of reported cases in case-number order, with their place in the export.
WITH h AS (
    SELECT DISTINCT e.event_id, e.case_id, e.event_at, e.status
    FROM case_events e
    WHERE e.is_deleted = 0 AND e.is_complete = 1
      AND e.event_type_id IN (SELECT event_type_id FROM event_types WHERE type = 3)
)
SELECT row_number() OVER (ORDER BY encode(c.case_number), h.event_at ASC NULLS FIRST, h.event_id) AS position,
       h.event_id, c.case_number AS casenumber, c.location AS streetaddress, h.event_at AS hearing_at,
       h.status AS judgment
FROM h
JOIN cases c ON c.case_id = h.case_id AND c.is_deleted = 0 AND c.division_id = 3
WHERE EXISTS (SELECT 1 FROM case_grid g WHERE g.case_id = h.case_id)
