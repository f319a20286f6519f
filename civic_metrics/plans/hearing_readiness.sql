-- Three lookups for every upcoming hearing.
WITH ev AS (
    SELECT DISTINCT e.event_id, e.case_id, e.event_at, e.is_complete, t.type, t.event_name
    FROM case_events e JOIN event_types t ON t.event_type_id = e.event_type_id WHERE e.is_deleted = 0
),
up AS (
    SELECT u.event_id, c.case_id, c.case_number, u.event_at AS hearing_at,
           (SELECT max(h.event_at) FROM ev h WHERE h.case_id = u.case_id AND h.is_complete = 1 AND h.type = 3
              AND CAST(h.event_at AS DATE) <= DATE '2016-06-30') AS last_hearing_at
    FROM ev u JOIN cases c ON c.case_id = u.case_id AND c.is_deleted = 0 AND c.division_id = 3
    WHERE u.is_complete = 0 AND u.type = 3 AND CAST(u.event_at AS DATE) > DATE '2016-06-30'
),
full_rows AS (
    SELECT event_id, case_number, hearing_at, last_hearing_at,
           (SELECT max(n.event_at) FROM ev n WHERE n.case_id = up.case_id AND n.is_complete = 1
              AND n.event_name IN ('Hearing Notice Mailed', 'Notice Posted') AND CAST(n.event_at AS DATE) <= DATE '2016-06-30'
              AND (up.last_hearing_at IS NULL OR n.event_at > up.last_hearing_at)) AS noticed_at,
           (SELECT max(i.inspected_at) FROM inspections i WHERE i.case_id = up.case_id AND i.is_complete = 1
              AND i.is_deleted = 0 AND CAST(i.inspected_at AS DATE) <= DATE '2016-06-30'
              AND (up.last_hearing_at IS NULL OR i.inspected_at > up.last_hearing_at)) AS inspected_at
    FROM up
)
SELECT *, noticed_at IS NOT NULL AND inspected_at IS NOT NULL AS ready FROM full_rows
