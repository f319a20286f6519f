-- Days to first inspection per division and quarter.
WITH firsts AS (
    SELECT c.case_id, c.division_id, c.filed_at, f.inspected_at,
           date_diff('day', CAST(c.filed_at AS DATE), CAST(f.inspected_at AS DATE)) AS age
    FROM cases c,
    LATERAL (
        SELECT i.inspected_at FROM inspections i
        WHERE i.case_id = c.case_id AND i.is_deleted = 0 AND i.is_complete = 1
        ORDER BY i.inspected_at ASC NULLS FIRST, i.inspection_id ASC
        LIMIT 1
    ) f
    WHERE c.is_deleted = 0 AND c.descr NOT ILIKE '%###TEST###%'
),
kept AS (
    SELECT *, CAST(year(inspected_at) AS VARCHAR) || ' Q' || CAST(quarter(inspected_at) AS VARCHAR) AS yearqtr FROM firsts
    WHERE age >= 0 AND CAST(filed_at AS DATE) >= DATE '2010-01-01'
      AND CAST(inspected_at AS DATE) <= DATE '2016-06-30'
)
SELECT division_id, yearqtr, count(*) AS cases, avg(age) AS avg_age FROM kept GROUP BY 1, 2
