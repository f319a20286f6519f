-- Percent of historic-district cases whose standing closure says voluntary compliance.
WITH standing AS (
    SELECT k.*, row_number() OVER (PARTITION BY k.case_id
                                   ORDER BY k.closed_at DESC NULLS LAST, k.closure_id DESC) AS latest
    FROM case_closures k JOIN cases c ON c.case_id = k.case_id AND c.is_deleted = 0
    WHERE k.is_deleted = 0 AND k.reopened_at IS NULL AND lower(rtrim(k.department, ' ')) = 'hdlc'
)
SELECT '19' AS dept, '2' AS measure_number, '19-2' AS index,
       'historic_district_landmarks_commission' AS org,
       'Percent of closed enforcement cases closed due to voluntary compliance' AS measure_name,
       CAST(year(closed_at) AS VARCHAR) || ' Q' || CAST(quarter(closed_at) AS VARCHAR) AS yearqtr,
       100.0 * count(*) FILTER (WHERE upper(trim(regexp_replace(reason, '[ \t]+', ' ', 'g')))
                                      = 'VOLUNTARY COMPLIANCE') / count(*) AS value,
       count(*) AS count
FROM standing WHERE latest = 1 GROUP BY 6
