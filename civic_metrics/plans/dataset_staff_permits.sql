-- Staff-approved historic-district permits, one row per distinct live complete issue event.
WITH pe AS (SELECT DISTINCT * FROM permit_events)
SELECT p.num, p.num_string AS numstring, p.ref_code AS refcode, p.is_closed AS isclosed,
       p.expires_at AS d_exp, g.division, p.code AS m_s, p.submittal_type AS submittaltype,
       g.filing_date AS filingdate, g.issue_date AS issuedate,
       CAST(date_diff('day', CAST(p.filed_at AS DATE), CAST(g.issue_date AS DATE)) AS INTEGER) AS daystoapprove,
       g.type
FROM permits p
JOIN permit_grid g ON g.permit_id = p.permit_id
JOIN pe ON pe.permit_id = p.permit_id
WHERE lower(rtrim(g.division)) = 'hdlc'
  AND p.is_deleted = 0
  AND p.descr NOT ILIKE '%###TEST###%'
  AND lower(rtrim(pe.event_name)) = 'permit issued' AND pe.is_complete = 1 AND pe.is_deleted = 0
  AND p.permit_id NOT IN (SELECT m.permit_id FROM permit_meetings m WHERE m.is_deleted = 0)
  AND p.permit_id NOT IN (SELECT e.permit_id FROM permit_events e
                          WHERE e.is_deleted = 0 AND lower(rtrim(e.event_name)) = 'returned for revision')
