-- Mean days from filing to the first dated hearing, per quarter filed.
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
firsts AS (SELECT case_id, min(event_at) AS first_at FROM rh WHERE event_at IS NOT NULL GROUP BY 1)
SELECT CAST(year(c.filed_at) AS VARCHAR) || ' Q' || CAST(quarter(c.filed_at) AS VARCHAR) AS yearqtr, count(*) AS cases,
       avg(date_diff('day', CAST(c.filed_at AS DATE), CAST(f.first_at AS DATE))) AS avg_days
FROM firsts f JOIN cases c ON c.case_id = f.case_id
WHERE c.filed_at IS NOT NULL
GROUP BY 1
