-- Every case checked at every month end.
WITH ends AS (
    SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end
    FROM generate_series(TIMESTAMP '2010-01-01', TIMESTAMP '2016-06-01', INTERVAL 1 MONTH) s(m)
)
SELECT e.month_end, c.division_id, count(*) AS open_cases,
       avg(date_diff('day', CAST(c.filed_at AS DATE), e.month_end)) AS avg_age_days
FROM ends e JOIN cases c ON CAST(c.filed_at AS DATE) <= e.month_end AND c.is_deleted = 0
WHERE NOT EXISTS (
    SELECT 1 FROM case_closures k
    WHERE k.case_id = c.case_id AND k.is_deleted = 0 AND CAST(k.closed_at AS DATE) <= e.month_end
      AND (k.reopened_at IS NULL OR CAST(k.reopened_at AS DATE) > e.month_end))
GROUP BY ALL
