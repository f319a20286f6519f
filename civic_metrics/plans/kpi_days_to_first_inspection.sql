-- Mean days from filing to the first completed inspection, per quarter of that inspection.
WITH firsts AS (
    SELECT c.case_id, c.filed_at, f.inspected_at
    FROM cases c,
    LATERAL (
        SELECT i.inspected_at
        FROM inspections i
        WHERE i.case_id = c.case_id AND i.is_deleted = 0 AND i.is_complete = 1
        ORDER BY i.inspected_at ASC NULLS FIRST, i.inspection_id ASC
        LIMIT 1
    ) f
    WHERE c.is_deleted = 0 AND c.division_id = 3 AND c.descr NOT ILIKE '%###TEST###%'
), aged AS (
    SELECT *, date_diff('day', CAST(filed_at AS DATE), CAST(inspected_at AS DATE)) AS age
    FROM firsts
)
SELECT CAST(year(inspected_at) AS VARCHAR) || ' Q' || CAST(quarter(inspected_at) AS VARCHAR) AS yearqtr,
       avg(age) AS value,
       count(*) AS count,
       'Avg. days to complete a new, initial inspection request' AS kpi_name
FROM aged
WHERE age >= 0
  AND CAST(filed_at AS DATE) >= DATE '2010-01-01'
  AND CAST(inspected_at AS DATE) <= DATE '2016-06-30'
GROUP BY 1
