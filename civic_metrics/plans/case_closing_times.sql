-- Kaplan-Meier estimate per division, as a product over all earlier closing times.
WITH t AS (
    SELECT c.case_id, c.division_id, CAST(c.filed_at AS DATE) AS filed,
           (SELECT min(CAST(k.closed_at AS DATE)) FROM case_closures k
            WHERE k.case_id = c.case_id AND k.is_deleted = 0 AND CAST(k.closed_at AS DATE) >= CAST(c.filed_at AS DATE)
              AND CAST(k.closed_at AS DATE) <= DATE '2016-06-30') AS closed
    FROM cases c WHERE c.is_deleted = 0 AND CAST(c.filed_at AS DATE) <= DATE '2016-06-30'
),
d AS (SELECT *, CAST(date_diff('day', filed, coalesce(closed, DATE '2016-06-30')) AS INT) AS days FROM t),
g AS (
    SELECT e.division_id, e.days, e.closed,
           (SELECT count(*) FROM d WHERE d.division_id IS NOT DISTINCT FROM e.division_id AND d.days >= e.days) AS at_risk
    FROM (SELECT division_id, days, count(closed) AS closed FROM d GROUP BY 1, 2 HAVING count(closed) > 0) e
)
SELECT division_id, days, at_risk, closed,
       (SELECT product(1 - p.closed / p.at_risk) FROM g p
        WHERE p.division_id IS NOT DISTINCT FROM g.division_id AND p.days <= g.days) AS still_open
FROM g
