-- Historic-district permits by the first approval rule they fail.
WITH base AS (
    SELECT p.*, g.issue_date FROM permits p JOIN permit_grid g ON g.permit_id = p.permit_id
    WHERE lower(rtrim(g.division)) = 'hdlc'
),
classified AS (
    SELECT permit_id,
        CASE
            WHEN is_deleted = 1 THEN 'deleted'
            WHEN descr IS NULL OR descr ILIKE '%###TEST###%' THEN 'test record'
            WHEN EXISTS (SELECT 1 FROM permit_meetings m WHERE m.permit_id = b.permit_id AND m.is_deleted = 0) THEN 'meeting'
            WHEN EXISTS (SELECT 1 FROM permit_events e WHERE e.permit_id = b.permit_id AND e.is_deleted = 0
                           AND lower(rtrim(e.event_name)) = 'returned for revision') THEN 'returned'
            WHEN NOT EXISTS (SELECT 1 FROM permit_events e WHERE e.permit_id = b.permit_id AND e.is_deleted = 0
                               AND e.is_complete = 1 AND lower(rtrim(e.event_name)) = 'permit issued') THEN 'not issued'
            WHEN coalesce(date_diff('day', CAST(filed_at AS DATE), CAST(issue_date AS DATE)) < 0, TRUE) THEN 'negative days'
            ELSE 'kept'
        END AS reason
    FROM base b
)
SELECT reason, count(DISTINCT permit_id) AS permits FROM classified GROUP BY 1
