-- Counts of known defects per source table.
SELECT 'cases' AS table_name, 'null_descr' AS "check", count(*) FILTER (WHERE descr IS NULL) AS count FROM cases
UNION ALL SELECT 'cases', 'test_record', count(*) FILTER (WHERE descr ILIKE '%###TEST###%') FROM cases
UNION ALL SELECT 'cases', 'null_filed_at', count(*) FILTER (WHERE filed_at IS NULL) FROM cases
UNION ALL SELECT 'cases', 'deleted', count(*) FILTER (WHERE is_deleted = 1) FROM cases
UNION ALL SELECT 'inspections', 'before_filing', count(*) FROM inspections i JOIN cases c ON c.case_id = i.case_id
          WHERE CAST(i.inspected_at AS DATE) < CAST(c.filed_at AS DATE)
UNION ALL SELECT 'inspections', 'undated', count(*) FILTER (WHERE inspected_at IS NULL) FROM inspections
UNION ALL SELECT 'inspections', 'incomplete', count(*) FILTER (WHERE is_complete = 0) FROM inspections
UNION ALL SELECT 'case_events', 'repeated', (SELECT count(*) FROM case_events) - (SELECT count(*) FROM (SELECT DISTINCT * FROM case_events))
UNION ALL SELECT 'case_events', 'undated_hearing', count(*) FROM case_events e JOIN event_types t
          ON t.event_type_id = e.event_type_id WHERE t.type = 3 AND e.event_at IS NULL
UNION ALL SELECT 'case_events', 'null_status_hearing', count(*) FROM case_events e JOIN event_types t
          ON t.event_type_id = e.event_type_id WHERE t.type = 3 AND e.status IS NULL
UNION ALL SELECT 'case_grid', 'missing', count(*) FROM cases c WHERE c.is_deleted = 0
          AND NOT EXISTS (SELECT 1 FROM case_grid g WHERE g.case_id = c.case_id)
UNION ALL SELECT 'permits', 'test_record', count(*) FILTER (WHERE descr ILIKE '%###TEST###%') FROM permits
UNION ALL SELECT 'permit_grid', 'issue_before_filing', count(*) FILTER (WHERE CAST(issue_date AS DATE) < CAST(filing_date AS DATE)) FROM permit_grid
UNION ALL SELECT 'permit_events', 'repeated', (SELECT count(*) FROM permit_events) - (SELECT count(*) FROM (SELECT DISTINCT * FROM permit_events))
