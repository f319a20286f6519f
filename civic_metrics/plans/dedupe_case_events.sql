-- Each distinct case event with its number of copies.
SELECT event_id, case_id, event_type_id, event_name, event_at, status, spawn_id, spawn_type,
       is_complete, is_deleted, count(*) AS copies
FROM case_events GROUP BY ALL
