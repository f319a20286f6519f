-- Consecutive complete steps within each reported case.
WITH s AS (
    SELECT DISTINCT e.event_id, e.case_id, e.event_type_id, e.event_at
    FROM case_events e JOIN cases c ON c.case_id = e.case_id AND c.is_deleted = 0 AND c.division_id = 3
    WHERE e.is_deleted = 0 AND e.is_complete = 1 AND e.event_at IS NOT NULL
      AND e.event_type_id IN (SELECT event_type_id FROM event_types)
),
p AS (
    SELECT case_id, event_type_id AS from_type, CAST(event_at AS DATE) AS at,
           lead(event_type_id) OVER w AS to_type, CAST(lead(event_at) OVER w AS DATE) AS next_at
    FROM s WINDOW w AS (PARTITION BY case_id ORDER BY event_at, event_id)
)
SELECT p.from_type, p.to_type, f.event_name AS from_step, t.event_name AS to_step, count(*) AS transitions,
       count(DISTINCT p.case_id) AS cases, CAST(median(date_diff('day', p.at, p.next_at)) AS DOUBLE) AS median_days
FROM p JOIN event_types f ON f.event_type_id = p.from_type JOIN event_types t ON t.event_type_id = p.to_type
GROUP BY ALL
