-- Reported cases per number of live completed inspections.
WITH per_case AS (
    SELECT c.case_id,
           (SELECT count(*) FROM inspections i
            WHERE i.case_id = c.case_id AND i.is_deleted = 0 AND i.is_complete = 1) AS n
    FROM cases c WHERE c.is_deleted = 0 AND c.division_id = 3
)
SELECT n AS inspections, count(*) AS cases FROM per_case GROUP BY 1
