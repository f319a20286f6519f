-- Whether each hearing has no strictly earlier hearing in its case.
WITH h AS (
    SELECT DISTINCT e.*
    FROM case_events e JOIN event_types t ON t.event_type_id = e.event_type_id AND t.type = 3
    WHERE e.is_deleted = 0 AND e.is_complete = 1
)
SELECT h.event_id, h.case_id,
       NOT EXISTS (SELECT 1 FROM h h2 WHERE h2.case_id = h.case_id AND h2.event_at < h.event_at) AS is_initial
FROM h
