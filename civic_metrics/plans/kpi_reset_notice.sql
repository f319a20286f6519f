-- Initial hearings per quarter with those judged 'Reset: Insufficient Notice' (NULL if any judgment is NULL).
WITH h AS (
    SELECT DISTINCT e.*
    FROM case_events e JOIN event_types t ON t.event_type_id = e.event_type_id AND t.type = 3
    WHERE e.is_deleted = 0 AND e.is_complete = 1
),
reported AS (
    SELECT h.* FROM h
    JOIN cases c ON c.case_id = h.case_id
    JOIN case_grid g ON g.case_id = h.case_id
    WHERE c.is_deleted = 0 AND c.division_id = 3
),
initial AS (
    SELECT r.* FROM reported r
    WHERE NOT EXISTS (SELECT 1 FROM h p WHERE p.case_id = r.case_id AND p.event_at < r.event_at)
)
SELECT CAST(year(event_at) AS VARCHAR) || ' Q' || CAST(quarter(event_at) AS VARCHAR) AS yearqtr,
       CASE WHEN count(status) = count(*)
            THEN CAST(sum(CASE WHEN status = 'Reset: Insufficient Notice' THEN 1 ELSE 0 END) AS BIGINT) END AS value,
       count(*) AS count,
       'Percent of hearings reset due to failure to properly notify the owner' AS kpi_name
FROM initial
GROUP BY 1
