-- Every demolition compared with every case.
WITH d AS (
    SELECT record_id, x, y, CASE
        WHEN regexp_full_match(demolition_start, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)?')
            THEN CAST(try_cast(demolition_start AS TIMESTAMP) AS DATE)
        WHEN regexp_full_match(demolition_start, '\d{2}/\d{2}/\d{4}')
            THEN CAST(try_strptime(demolition_start, '%m/%d/%Y') AS DATE) END AS demolished_on
    FROM demolitions WHERE isfinite(x) AND isfinite(y) AND NOT (x = 0 AND y = 0)
),
c AS (
    SELECT x, y, CAST(filed_at AS DATE) AS filed FROM cases
    WHERE is_deleted = 0 AND filed_at IS NOT NULL AND isfinite(x) AND isfinite(y) AND NOT (x = 0 AND y = 0)
)
SELECT d.record_id, d.demolished_on,
       count(*) FILTER (WHERE date_diff('day', c.filed, d.demolished_on) BETWEEN 1 AND 365) AS cases_before,
       count(*) FILTER (WHERE date_diff('day', d.demolished_on, c.filed) BETWEEN 1 AND 365) AS cases_after
FROM d LEFT JOIN c ON sqrt((c.x - d.x) ** 2 + (c.y - d.y) ** 2) <= 500
WHERE d.demolished_on IS NOT NULL
GROUP BY ALL
