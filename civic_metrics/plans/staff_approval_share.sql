-- Share of issued historic-district permits approved by staff, per quarter of issue.
WITH pe AS (SELECT DISTINCT * FROM permit_events),
staff AS (
    SELECT p.permit_id, g.type, g.issue_date,
           date_diff('day', CAST(p.filed_at AS DATE), CAST(g.issue_date AS DATE)) AS days
    FROM permits p
    JOIN permit_grid g ON g.permit_id = p.permit_id
    JOIN pe ON pe.permit_id = p.permit_id
    WHERE lower(rtrim(g.division)) = 'hdlc' AND p.is_deleted = 0 AND p.descr NOT ILIKE '%###TEST###%'
      AND lower(rtrim(pe.event_name)) = 'permit issued' AND pe.is_complete = 1 AND pe.is_deleted = 0
      AND NOT EXISTS (SELECT 1 FROM permit_meetings m WHERE m.permit_id = p.permit_id AND m.is_deleted = 0)
      AND NOT EXISTS (SELECT 1 FROM permit_events e WHERE e.permit_id = p.permit_id AND e.is_deleted = 0
                        AND lower(rtrim(e.event_name)) = 'returned for revision')
),
issued AS (
    SELECT p.permit_id, g.issue_date FROM permits p JOIN permit_grid g ON g.permit_id = p.permit_id
    WHERE lower(rtrim(g.division)) = 'hdlc' AND p.is_deleted = 0 AND p.descr NOT ILIKE '%###TEST###%'
      AND EXISTS (SELECT 1 FROM permit_events e WHERE e.permit_id = p.permit_id AND e.is_deleted = 0
                    AND e.is_complete = 1 AND lower(rtrim(e.event_name)) = 'permit issued')
)
SELECT CAST(year(issue_date) AS VARCHAR) || ' Q' || CAST(quarter(issue_date) AS VARCHAR) AS yearqtr, count(*) AS issued,
       count(*) FILTER (WHERE permit_id IN (SELECT permit_id FROM staff)) AS staff_approved,
       count(*) FILTER (WHERE permit_id IN (SELECT permit_id FROM staff)) / count(*) AS share
FROM issued GROUP BY 1
