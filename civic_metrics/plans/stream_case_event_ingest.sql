-- Each distinct case event once.
SELECT DISTINCT * FROM case_events
