-- One summary row per live case.
WITH ev AS (SELECT DISTINCT * FROM case_events WHERE is_deleted = 0),
hearing AS (
    SELECT ev.* FROM ev JOIN event_types t ON t.event_type_id = ev.event_type_id
    WHERE t.type = 3 AND ev.is_complete = 1
),
insp AS (SELECT * FROM inspections WHERE is_deleted = 0 AND is_complete = 1)
SELECT c.case_id, c.filed_at,
       (SELECT min(inspected_at) FROM insp WHERE insp.case_id = c.case_id) AS first_inspection_at,
       (SELECT count(*) FROM insp WHERE insp.case_id = c.case_id) AS inspections,
       (SELECT count(*) FROM hearing WHERE hearing.case_id = c.case_id) AS hearings,
       (SELECT min(event_at) FROM hearing WHERE hearing.case_id = c.case_id) AS first_hearing_at,
       (SELECT max(event_at) FROM hearing WHERE hearing.case_id = c.case_id) AS last_hearing_at,
       (SELECT count(*) FROM ev WHERE ev.case_id = c.case_id) AS events
FROM cases c WHERE c.is_deleted = 0
