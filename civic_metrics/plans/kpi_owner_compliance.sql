-- Monthly compliance judgments plus approved lien waivers, summed per quarter (inner join on month).
WITH h AS (
    SELECT DISTINCT e.*
    FROM case_events e JOIN event_types t ON t.event_type_id = e.event_type_id AND t.type = 3
    WHERE e.is_deleted = 0 AND e.is_complete = 1
),
monthly AS (
    SELECT CAST(date_trunc('month', h.event_at) AS DATE) AS month, count(*) AS n
    FROM h
    JOIN cases c ON c.case_id = h.case_id
    JOIN case_grid g ON g.case_id = h.case_id
    WHERE c.is_deleted = 0 AND c.division_id = 3 AND h.event_at IS NOT NULL
      AND (h.status ILIKE '%compli%' OR h.status ILIKE '%abate%')
    GROUP BY 1
),
lien AS (SELECT CAST(month AS DATE) AS month, approved_lien_waivers AS amount FROM lien_waivers),
combined AS (SELECT m.month, m.n + l.amount AS total FROM monthly m JOIN lien l ON l.month = m.month)
SELECT CAST(year(month) AS VARCHAR) || ' Q' || CAST(quarter(month) AS VARCHAR) AS yearqtr,
       CAST(sum(total) AS BIGINT) AS value,
       'Number of blighted properties brought into compliance by property owners' AS kpi_name
FROM combined
GROUP BY 1
