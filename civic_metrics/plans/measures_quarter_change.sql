-- Each dated measure value beside the same index's value one quarter earlier.
WITH measures AS (
    SELECT '6' AS dept, '1' AS measure_number, '6-1' AS index, 'code_enforcement' AS org,
           kpi_name AS measure_name, yearqtr, CAST(value AS DOUBLE) AS value, CAST(count AS BIGINT) AS count
    FROM (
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
    ) m1
    UNION ALL
    SELECT '6' AS dept, '2' AS measure_number, '6-2' AS index, 'code_enforcement' AS org,
           kpi_name AS measure_name, yearqtr, CAST(value AS DOUBLE) AS value, CAST(NULL AS BIGINT) AS count
    FROM (
        WITH ev AS (SELECT DISTINCT * FROM case_events),
        monthly AS (
            SELECT CAST(date_trunc('month', i.inspected_at) AS DATE) AS month, count(*) AS n
            FROM inspections i
            JOIN cases c ON c.case_id = i.case_id
            JOIN ev e ON e.spawn_id = i.inspection_id AND e.spawn_type = 1
            WHERE c.is_deleted = 0 AND i.is_deleted = 0 AND e.is_deleted = 0
              AND c.descr NOT ILIKE '%###TEST###$' AND i.is_complete = 1 AND c.division_id = 3
              AND i.inspected_at >= TIMESTAMP '2010-01-01 00:00:00'
              AND i.inspected_at <= TIMESTAMP '2016-06-30 00:00:00'
            GROUP BY 1
        ),
        demo AS (SELECT CAST(month AS DATE) AS month, demo_inspections AS amount FROM demo_inspections)
        SELECT CAST(year(m.month) AS VARCHAR) || ' Q' || CAST(quarter(m.month) AS VARCHAR) AS yearqtr,
               CAST(sum(m.n + d.amount) AS BIGINT) AS value,
               'Number of inspections' AS kpi_name
        FROM monthly m JOIN demo d ON d.month = m.month
        GROUP BY 1
    ) m2
    UNION ALL
    SELECT '6' AS dept, '3' AS measure_number, '6-3' AS index, 'code_enforcement' AS org,
           kpi_name AS measure_name, yearqtr, CAST(value AS DOUBLE) AS value, CAST(NULL AS BIGINT) AS count
    FROM (
        WITH h AS (
            SELECT DISTINCT e.*
            FROM case_events e JOIN event_types t ON t.event_type_id = e.event_type_id AND t.type = 3
            WHERE e.is_deleted = 0 AND e.is_complete = 1
        ),
        reported AS (
            SELECT h.* FROM h
            JOIN cases c ON c.case_id = h.case_id
            JOIN case_grid g ON g.case_id = h.case_id
            WHERE c.is_deleted = 0 AND c.division_id = 3
        ),
        initial AS (
            SELECT r.* FROM reported r
            WHERE NOT EXISTS (SELECT 1 FROM h p WHERE p.case_id = r.case_id AND p.event_at < r.event_at)
        )
        SELECT CAST(year(event_at) AS VARCHAR) || ' Q' || CAST(quarter(event_at) AS VARCHAR) AS yearqtr,
               count(*) AS value,
               'Number of properties brought to hearing' AS kpi_name
        FROM initial
        GROUP BY 1
    ) m3
    UNION ALL
    SELECT '6' AS dept, '4' AS measure_number, '6-4' AS index, 'code_enforcement' AS org,
           kpi_name AS measure_name, yearqtr, CAST(value AS DOUBLE) AS value, CAST(count AS BIGINT) AS count
    FROM (
        WITH h AS (
            SELECT DISTINCT e.*
            FROM case_events e JOIN event_types t ON t.event_type_id = e.event_type_id AND t.type = 3
            WHERE e.is_deleted = 0 AND e.is_complete = 1
        ),
        reported AS (
            SELECT h.* FROM h
            JOIN cases c ON c.case_id = h.case_id
            JOIN case_grid g ON g.case_id = h.case_id
            WHERE c.is_deleted = 0 AND c.division_id = 3
        ),
        initial AS (
            SELECT r.* FROM reported r
            WHERE NOT EXISTS (SELECT 1 FROM h p WHERE p.case_id = r.case_id AND p.event_at < r.event_at)
        )
        SELECT CAST(year(event_at) AS VARCHAR) || ' Q' || CAST(quarter(event_at) AS VARCHAR) AS yearqtr,
               CASE WHEN count(status) = count(*)
                    THEN CAST(sum(CASE WHEN status = 'Reset: Insufficient Notice' THEN 1 ELSE 0 END) AS BIGINT) END AS value,
               count(*) AS count,
               'Percent of hearings reset due to failure to properly notify the owner' AS kpi_name
        FROM initial
        GROUP BY 1
    ) m4
    UNION ALL
    SELECT '6' AS dept, '5' AS measure_number, '6-5' AS index, 'code_enforcement' AS org,
           kpi_name AS measure_name, yearqtr, CAST(value AS DOUBLE) AS value, CAST(count AS BIGINT) AS count
    FROM (
        WITH h AS (
            SELECT DISTINCT e.*
            FROM case_events e JOIN event_types t ON t.event_type_id = e.event_type_id AND t.type = 3
            WHERE e.is_deleted = 0 AND e.is_complete = 1
        ),
        reported AS (
            SELECT h.* FROM h
            JOIN cases c ON c.case_id = h.case_id
            JOIN case_grid g ON g.case_id = h.case_id
            WHERE c.is_deleted = 0 AND c.division_id = 3
        ),
        initial AS (
            SELECT r.* FROM reported r
            WHERE NOT EXISTS (SELECT 1 FROM h p WHERE p.case_id = r.case_id AND p.event_at < r.event_at)
        )
        SELECT CAST(year(event_at) AS VARCHAR) || ' Q' || CAST(quarter(event_at) AS VARCHAR) AS yearqtr,
               CASE WHEN count(status) = count(*)
                    THEN CAST(sum(CASE WHEN status = 'Reset: Not Re-Inspected' THEN 1 ELSE 0 END) AS BIGINT) END AS value,
               count(*) AS count,
               'Percent of hearings reset due to failure to re-inspect the property' AS kpi_name
        FROM initial
        GROUP BY 1
    ) m5
    UNION ALL
    SELECT '6' AS dept, '6' AS measure_number, '6-6' AS index, 'code_enforcement' AS org,
           kpi_name AS measure_name, yearqtr, CAST(value AS DOUBLE) AS value, CAST(NULL AS BIGINT) AS count
    FROM (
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
    ) m6
    UNION ALL
    SELECT '6' AS dept, '7' AS measure_number, '6-7' AS index, 'code_enforcement' AS org,
           kpi_name AS measure_name, yearqtr, CAST(value AS DOUBLE) AS value, CAST(NULL AS BIGINT) AS count
    FROM (
        WITH h AS (
            SELECT DISTINCT e.*
            FROM case_events e JOIN event_types t ON t.event_type_id = e.event_type_id AND t.type = 3
            WHERE e.is_deleted = 0 AND e.is_complete = 1
        ),
        monthly AS (
            SELECT CAST(date_trunc('month', h.event_at) AS DATE) AS month, count(*) AS n
            FROM h
            JOIN cases c ON c.case_id = h.case_id
            JOIN case_grid g ON g.case_id = h.case_id
            WHERE c.is_deleted = 0 AND c.division_id = 3 AND h.event_at IS NOT NULL
              AND (h.status ILIKE '%compli%' OR h.status ILIKE '%abate%')
            GROUP BY 1
        ),
        lien AS (SELECT CAST(month AS DATE) AS month, approved_lien_waivers AS amount FROM lien_waivers),
        combined AS (SELECT m.month, m.n + l.amount AS total FROM monthly m JOIN lien l ON l.month = m.month)
        SELECT CAST(year(month) AS VARCHAR) || ' Q' || CAST(quarter(month) AS VARCHAR) AS yearqtr,
               CAST(sum(total) AS BIGINT) AS value,
               'Number of blighted properties brought into compliance by property owners' AS kpi_name
        FROM combined
        GROUP BY 1
    ) m7
    UNION ALL
    SELECT dept, measure_number, index, org, measure_name, yearqtr, CAST(value AS DOUBLE) AS value,
           CAST(count AS BIGINT) AS count
    FROM (
        WITH pe AS (SELECT DISTINCT * FROM permit_events),
        kept AS (
            SELECT g.issue_date,
                   date_diff('day', CAST(p.filed_at AS DATE), CAST(g.issue_date AS DATE)) AS days
            FROM permits p
            JOIN permit_grid g ON g.permit_id = p.permit_id
            JOIN pe ON pe.permit_id = p.permit_id
            WHERE lower(rtrim(g.division)) = 'hdlc'
              AND p.is_deleted = 0
              AND p.descr NOT ILIKE '%###TEST###%'
              AND lower(rtrim(pe.event_name)) = 'permit issued' AND pe.is_complete = 1 AND pe.is_deleted = 0
              AND NOT EXISTS (SELECT 1 FROM permit_meetings m WHERE m.permit_id = p.permit_id AND m.is_deleted = 0)
              AND NOT EXISTS (SELECT 1 FROM permit_events e WHERE e.permit_id = p.permit_id AND e.is_deleted = 0
                                AND lower(rtrim(e.event_name)) = 'returned for revision')
        )
        SELECT '19' AS dept, '1' AS measure_number, '19-1' AS index,
               'historic_district_landmarks_commission' AS org,
               'Avg. days to review staff approvable applications' AS measure_name,
               CAST(year(issue_date) AS VARCHAR) || ' Q' || CAST(quarter(issue_date) AS VARCHAR) AS yearqtr,
               round_even(avg(days), 1) AS value,
               count(*) AS count
        FROM kept
        WHERE days >= 0
        GROUP BY 6
    ) m19
),
dated AS (
    SELECT index, yearqtr, value,
           CAST(substr(yearqtr, 1, 4) AS INTEGER) * 4 + CAST(substr(yearqtr, 7, 1) AS INTEGER) - 1 AS q
    FROM measures WHERE yearqtr IS NOT NULL
)
SELECT a.index, a.yearqtr, a.value, b.value AS previous, a.value - b.value AS change
FROM dated a LEFT JOIN dated b ON b.index = a.index AND b.q = a.q - 1
