-- Row counts of the historic-district permit tables.
SELECT 'permits' AS table_name, count(*) AS row_count FROM permits
UNION ALL SELECT 'permit_grid', count(*) FROM permit_grid
UNION ALL SELECT 'permit_events', count(*) FROM permit_events
UNION ALL SELECT 'permit_meetings', count(*) FROM permit_meetings
