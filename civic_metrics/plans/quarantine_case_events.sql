-- Distinct case events that break a reference or flag rule, with the first rule broken.
WITH ev AS (SELECT DISTINCT * FROM case_events),
classified AS (
    SELECT event_id,
        CASE
            WHEN case_id NOT IN (SELECT case_id FROM cases WHERE case_id IS NOT NULL) OR case_id IS NULL THEN 'unknown_case'
            WHEN NOT EXISTS (SELECT 1 FROM event_types t WHERE t.event_type_id = ev.event_type_id) THEN 'unknown_type'
            WHEN spawn_type = 1 AND NOT EXISTS (SELECT 1 FROM inspections i WHERE i.inspection_id = ev.spawn_id) THEN 'bad_spawn'
            WHEN coalesce(is_complete NOT IN (0, 1), TRUE) OR coalesce(is_deleted NOT IN (0, 1), TRUE) THEN 'bad_flag'
        END AS reason
    FROM ev
)
SELECT event_id, reason FROM classified WHERE reason IS NOT NULL
