-- Row counts of the code-enforcement tables.
SELECT 'cases' AS table_name, count(*) AS row_count FROM cases
UNION ALL SELECT 'inspections', count(*) FROM inspections
UNION ALL SELECT 'case_events', count(*) FROM case_events
UNION ALL SELECT 'event_types', count(*) FROM event_types
UNION ALL SELECT 'case_grid', count(*) FROM case_grid
