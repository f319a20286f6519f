-- Initial inspection outcome of reported cases per quarter, from the case summary.
SELECT CAST(year(g.init_inspection_at) AS VARCHAR) || ' Q' || CAST(quarter(g.init_inspection_at) AS VARCHAR) AS yearqtr, g.init_inspection_status, count(*) AS cases
FROM cases c JOIN case_grid g ON g.case_id = c.case_id
WHERE c.is_deleted = 0 AND c.division_id = 3
GROUP BY 1, 2
