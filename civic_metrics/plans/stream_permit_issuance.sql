-- Distinct live complete issue events of historic-district permits and distinct permits, per month.
WITH pe AS (SELECT DISTINCT * FROM permit_events)
SELECT CAST(date_trunc('month', pe.event_at) AS DATE) AS month, count(*) AS issued_events,
       count(DISTINCT pe.permit_id) AS permits
FROM pe
WHERE pe.is_deleted = 0 AND pe.is_complete = 1 AND lower(rtrim(pe.event_name)) = 'permit issued'
  AND pe.event_at IS NOT NULL
  AND pe.permit_id IN (SELECT permit_id FROM permit_grid WHERE lower(rtrim(division)) = 'hdlc')
GROUP BY 1
