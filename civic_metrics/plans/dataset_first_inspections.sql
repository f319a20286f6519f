-- Reported non-test cases with their earliest live completed inspection.
SELECT CAST(f.inspected_at AS DATE) AS "inspection.completed", CAST(c.filed_at AS DATE) AS "case.established",
       c.case_number AS numstring, c.location, c.is_closed AS isclosed,
       date_diff('day', CAST(c.filed_at AS DATE), CAST(f.inspected_at AS DATE)) AS ageindays
FROM cases c,
LATERAL (
    SELECT i.inspected_at FROM inspections i
    WHERE i.case_id = c.case_id AND i.is_deleted = 0 AND i.is_complete = 1
    ORDER BY i.inspected_at ASC NULLS FIRST, i.inspection_id ASC
    LIMIT 1
) f
WHERE c.is_deleted = 0 AND c.division_id = 3 AND c.descr NOT ILIKE '%###TEST###%'
