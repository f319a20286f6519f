-- Units demolished per quarter of the parsed demolition start; NULL units skipped, all-NULL is 0.
WITH typed AS (
    SELECT
        try_strptime(demolition_start,
                     ['%Y-%m-%dT%H:%M:%S.%g', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d', '%m/%d/%Y']) AS start_at,
        CASE WHEN regexp_full_match(trim(units, E' \t\r\n'), '[+-]?[0-9]+')
             THEN TRY_CAST(trim(units, E' \t\r\n') AS INTEGER) END AS n
    FROM demolitions
)
SELECT CAST(year(start_at) AS VARCHAR) || ' Q' || CAST(quarter(start_at) AS VARCHAR) AS yearqtr,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS value,
       'Number of blighted units demolished' AS kpi_name
FROM typed
GROUP BY 1
