-- Open historic-district permits past expiry at the reporting date, per quarter of expiry.
SELECT CAST(year(p.expires_at) AS VARCHAR) || ' Q' || CAST(quarter(p.expires_at) AS VARCHAR) AS yearqtr, count(*) AS permits
FROM permits p
WHERE p.is_deleted = 0 AND p.is_closed = 0 AND p.expires_at IS NOT NULL
  AND CAST(p.expires_at AS DATE) < DATE '2016-06-30'
  AND p.permit_id IN (SELECT permit_id FROM permit_grid WHERE lower(rtrim(division)) = 'hdlc')
GROUP BY 1
