-- Properties by following shared addresses and coordinates; then every closure against every filing.
WITH RECURSIVE keys AS (
    SELECT case_id, 'a' || upper(regexp_replace(trim(location, E' \t\n\r\f\x0B'), '\s+', ' ', 'g')) AS key
    FROM cases WHERE is_deleted = 0 AND location IS NOT NULL
    UNION ALL
    SELECT case_id, 'p' || x || ',' || y FROM cases
    WHERE is_deleted = 0 AND x IS NOT NULL AND y IS NOT NULL AND NOT (x = 0 AND y = 0)
),
links AS (SELECT DISTINCT a.case_id AS a, b.case_id AS b FROM keys a JOIN keys b ON a.key = b.key AND a.case_id <> b.case_id),
reach AS (
    SELECT case_id AS a, case_id AS b FROM cases WHERE is_deleted = 0
    UNION
    SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b
),
k AS (
    SELECT k.closure_id, k.case_id, CAST(k.closed_at AS DATE) AS closed, CAST(k.reopened_at AS DATE) AS reopened,
           upper(regexp_replace(regexp_replace(k.reason, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS reason
    FROM case_closures k JOIN cases c ON c.case_id = k.case_id AND c.is_deleted = 0
    WHERE k.is_deleted = 0 AND date_diff('day', CAST(k.closed_at AS DATE), DATE '2016-06-30') >= 365
),
again AS (
    SELECT DISTINCT k.closure_id FROM k JOIN reach r ON r.a = k.case_id AND r.b <> k.case_id
    JOIN cases c ON c.case_id = r.b AND date_diff('day', k.closed, CAST(c.filed_at AS DATE)) BETWEEN 1 AND 365
)
SELECT reason, CAST(year(closed) AS INT) AS year, count(*) AS closures,
       count(*) FILTER (WHERE coalesce(date_diff('day', closed, reopened) BETWEEN 1 AND 365, FALSE)
                           OR closure_id IN (SELECT closure_id FROM again)) AS relapsed,
       relapsed / closures AS share
FROM k GROUP BY ALL
