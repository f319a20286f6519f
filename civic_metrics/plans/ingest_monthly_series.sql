-- Both hand-kept monthly series, typed.
SELECT 'demo_inspections' AS series, CAST(strptime(month, '%Y-%m-%d') AS DATE) AS month,
       CAST(demo_inspections AS INTEGER) AS amount FROM demo_inspections
UNION ALL
SELECT 'lien_waivers', CAST(strptime(month, '%Y-%m-%d') AS DATE), CAST(approved_lien_waivers AS INTEGER)
FROM lien_waivers
