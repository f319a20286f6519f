-- Demolitions and units per month of the parsed start date and program.
WITH typed AS (
    SELECT program,
           try_strptime(demolition_start,
                        ['%Y-%m-%dT%H:%M:%S.%g', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d', '%m/%d/%Y']) AS start_at,
           CASE WHEN regexp_full_match(trim(units, E' \t\r\n'), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(units, E' \t\r\n') AS INTEGER) END AS n
    FROM demolitions
)
SELECT CAST(date_trunc('month', start_at) AS DATE) AS month, program, count(*) AS demolitions,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS units
FROM typed GROUP BY 1, 2
