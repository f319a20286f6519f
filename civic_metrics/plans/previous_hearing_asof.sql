-- Latest strictly earlier hearing of the same case, for every hearing.
WITH h AS (
    SELECT DISTINCT e.*
    FROM case_events e JOIN event_types t ON t.event_type_id = e.event_type_id AND t.type = 3
    WHERE e.is_deleted = 0 AND e.is_complete = 1
)
SELECT h.event_id, h.case_id, h.event_at, p.event_id AS prev_event_id, p.event_at AS prev_event_at,
       p.status AS prev_status
FROM h
LEFT JOIN LATERAL (
    SELECT h2.event_id, h2.event_at, h2.status FROM h h2
    WHERE h2.case_id = h.case_id AND h2.event_at < h.event_at
    ORDER BY h2.event_at DESC, h2.event_id DESC
    LIMIT 1
) p ON TRUE
