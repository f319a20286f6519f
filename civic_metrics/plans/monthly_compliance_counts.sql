-- Hearings of reported cases with a compliance or abatement judgment, per month.
WITH h AS (
    SELECT DISTINCT e.*
    FROM case_events e JOIN event_types t ON t.event_type_id = e.event_type_id AND t.type = 3
    WHERE e.is_deleted = 0 AND e.is_complete = 1
)
SELECT CAST(date_trunc('month', h.event_at) AS DATE) AS month, count(*) AS compliance
FROM h
JOIN cases c ON c.case_id = h.case_id
JOIN case_grid g ON g.case_id = h.case_id
WHERE c.is_deleted = 0 AND c.division_id = 3 AND h.event_at IS NOT NULL
  AND (h.status ILIKE '%compli%' OR h.status ILIKE '%abate%')
GROUP BY 1
