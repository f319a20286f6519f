-- Distinct cases and initial hearings per quarter.
WITH h AS (
    SELECT DISTINCT e.*
    FROM case_events e JOIN event_types t ON t.event_type_id = e.event_type_id AND t.type = 3
    WHERE e.is_deleted = 0 AND e.is_complete = 1
),
rh AS (
    SELECT h.* FROM h
    JOIN cases c ON c.case_id = h.case_id
    JOIN case_grid g ON g.case_id = h.case_id
    WHERE c.is_deleted = 0 AND c.division_id = 3
),
initial AS (
    SELECT r.* FROM rh r
    WHERE NOT EXISTS (SELECT 1 FROM h p WHERE p.case_id = r.case_id AND p.event_at < r.event_at)
)
SELECT CAST(year(event_at) AS VARCHAR) || ' Q' || CAST(quarter(event_at) AS VARCHAR) AS yearqtr, count(DISTINCT case_id) AS cases, count(*) AS hearings
FROM initial GROUP BY 1
