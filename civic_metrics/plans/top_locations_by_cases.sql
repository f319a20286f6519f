-- The twenty address keys with the most live cases.
WITH keyed AS (
    SELECT upper(regexp_replace(regexp_replace(location, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS location_key,
           division_id
    FROM cases WHERE is_deleted = 0 AND location IS NOT NULL
),
per_key AS (
    SELECT location_key, count(*) AS cases, count(DISTINCT division_id) AS divisions
    FROM keyed GROUP BY 1
)
SELECT location_key, cases, divisions,
       CAST(row_number() OVER (ORDER BY cases DESC, location_key ASC) AS INTEGER) AS rank
FROM per_key
QUALIFY rank <= 20
