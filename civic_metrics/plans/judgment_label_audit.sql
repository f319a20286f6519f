-- Hearing judgment texts with their canonical form and whether variants exist.
WITH h AS (
    SELECT DISTINCT e.* FROM case_events e
    JOIN event_types t ON t.event_type_id = e.event_type_id AND t.type = 3
),
per_status AS (
    SELECT status, upper(regexp_replace(trim(status, E' \t'), '[ \t]+', ' ', 'g')) AS canonical,
           count(*) AS hearings
    FROM h WHERE status IS NOT NULL GROUP BY status
)
SELECT status, canonical, hearings,
       (SELECT count(*) FROM per_status p2 WHERE p2.canonical = p.canonical) > 1 AS variant
FROM per_status p
