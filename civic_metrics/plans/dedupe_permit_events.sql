-- Each distinct permit event with its number of copies.
SELECT permit_event_id, permit_id, event_name, event_at, is_complete, is_deleted, count(*) AS copies
FROM permit_events GROUP BY ALL
