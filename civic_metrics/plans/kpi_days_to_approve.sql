-- Mean days to approve staff-approved permits per quarter of issue, one decimal, halves to even.
WITH pe AS (SELECT DISTINCT * FROM permit_events),
kept AS (
    SELECT g.issue_date,
           date_diff('day', CAST(p.filed_at AS DATE), CAST(g.issue_date AS DATE)) AS days
    FROM permits p
    JOIN permit_grid g ON g.permit_id = p.permit_id
    JOIN pe ON pe.permit_id = p.permit_id
    WHERE lower(rtrim(g.division)) = 'hdlc'
      AND p.is_deleted = 0
      AND p.descr NOT ILIKE '%###TEST###%'
      AND lower(rtrim(pe.event_name)) = 'permit issued' AND pe.is_complete = 1 AND pe.is_deleted = 0
      AND NOT EXISTS (SELECT 1 FROM permit_meetings m WHERE m.permit_id = p.permit_id AND m.is_deleted = 0)
      AND NOT EXISTS (SELECT 1 FROM permit_events e WHERE e.permit_id = p.permit_id AND e.is_deleted = 0
                        AND lower(rtrim(e.event_name)) = 'returned for revision')
)
SELECT '19' AS dept, '1' AS measure_number, '19-1' AS index,
       'historic_district_landmarks_commission' AS org,
       'Avg. days to review staff approvable applications' AS measure_name,
       CAST(year(issue_date) AS VARCHAR) || ' Q' || CAST(quarter(issue_date) AS VARCHAR) AS yearqtr,
       round_even(avg(days), 1) AS value,
       count(*) AS count
FROM kept
WHERE days >= 0
GROUP BY 6
