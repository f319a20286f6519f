-- Every case compared with every other, then groups by following nearness from case to case.
WITH RECURSIVE c AS (
    SELECT case_id, x, y, CAST(filed_at AS DATE) AS filed, date_diff('day', CAST(filed_at AS DATE), DATE '2016-06-30') AS age
    FROM cases WHERE is_deleted = 0 AND isfinite(x) AND isfinite(y) AND NOT (x = 0 AND y = 0)
),
hot AS (
    SELECT n.case_id, n.x, n.y, n.filed
    FROM c n JOIN c o ON sqrt((n.x - o.x) ** 2 + (n.y - o.y) ** 2) <= 750 AND o.age BETWEEN 0 AND 729
    WHERE n.age BETWEEN 0 AND 364
    GROUP BY ALL
    HAVING count(*) FILTER (WHERE o.age < 365) >= greatest(5, 2 * count(*) FILTER (WHERE o.age >= 365))
),
reach AS (
    SELECT case_id AS a, case_id AS b FROM hot
    UNION
    SELECT r.a, n.case_id FROM reach r JOIN hot o ON o.case_id = r.b
    JOIN hot n ON sqrt((n.x - o.x) ** 2 + (n.y - o.y) ** 2) <= 750
),
spot AS (SELECT a AS case_id, min(b) AS hotspot_id FROM reach GROUP BY a)
SELECT hotspot_id, count(*) AS cases, avg(x) AS x, avg(y) AS y, max(filed) AS last_filed
FROM spot JOIN hot USING (case_id) GROUP BY hotspot_id
