-- Share of initial hearings per quarter judged with each reset reason.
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
),
reasons(reason) AS (VALUES ('Reset: Insufficient Notice'), ('Reset: Not Re-Inspected'))
SELECT reasons.reason, CAST(year(i.event_at) AS VARCHAR) || ' Q' || CAST(quarter(i.event_at) AS VARCHAR) AS yearqtr,
       count(*) FILTER (WHERE i.status = reasons.reason) AS matched,
       count(*) AS count,
       100.0 * count(*) FILTER (WHERE i.status = reasons.reason) / count(*) AS percent
FROM initial i CROSS JOIN reasons
GROUP BY 1, 2
