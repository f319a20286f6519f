-- Test records by marker variant and table.
WITH marked AS (
    SELECT 'cases' AS table_name, descr, is_deleted FROM cases WHERE descr ILIKE '%###TEST###%'
    UNION ALL
    SELECT 'permits', descr, is_deleted FROM permits WHERE descr ILIKE '%###TEST###%'
)
SELECT table_name,
       CASE WHEN lower(descr) LIKE '%###test###$' THEN 'suffix_dollar'
            WHEN strpos(descr, '###TEST###') > 0 THEN 'exact' ELSE 'other_case' END AS variant,
       count(*) AS records, count(*) FILTER (WHERE is_deleted = 0) AS live
FROM marked GROUP BY 1, 2
