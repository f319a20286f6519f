-- Open reported cases at the reporting date by quarter filed and age band.
WITH open_cases AS (
    SELECT filed_at, date_diff('day', CAST(filed_at AS DATE), DATE '2016-06-30') AS age
    FROM cases
    WHERE is_deleted = 0 AND division_id = 3 AND is_closed = 0 AND filed_at IS NOT NULL
      AND CAST(filed_at AS DATE) <= DATE '2016-06-30'
)
SELECT CAST(year(filed_at) AS VARCHAR) || ' Q' || CAST(quarter(filed_at) AS VARCHAR) AS yearqtr,
       CASE WHEN age <= 90 THEN '0-90' WHEN age <= 365 THEN '91-365'
            WHEN age <= 730 THEN '366-730' ELSE '731+' END AS band,
       count(*) AS open_cases
FROM open_cases GROUP BY 1, 2
