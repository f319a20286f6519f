-- Most recent dated hearing per case (undated oldest, ties to the largest id).
WITH h AS (
    SELECT DISTINCT e.*
    FROM case_events e JOIN event_types t ON t.event_type_id = e.event_type_id AND t.type = 3
    WHERE e.is_deleted = 0 AND e.is_complete = 1
),
per_case AS (SELECT case_id, count(*) AS hearings FROM h GROUP BY case_id)
SELECT p.case_id, l.event_id, l.event_at, l.status, p.hearings
FROM per_case p,
LATERAL (
    SELECT h.event_id, h.event_at, h.status FROM h
    WHERE h.case_id = p.case_id
    ORDER BY h.event_at DESC NULLS LAST, h.event_id DESC
    LIMIT 1
) l
