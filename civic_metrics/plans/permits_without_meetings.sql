-- Permits never reviewed in a live meeting nor returned for revision.
SELECT p.permit_id FROM permits p
WHERE NOT EXISTS (SELECT 1 FROM permit_meetings m WHERE m.permit_id = p.permit_id AND m.is_deleted = 0)
  AND NOT EXISTS (SELECT 1 FROM permit_events e WHERE e.permit_id = p.permit_id AND e.is_deleted = 0
                    AND lower(rtrim(e.event_name)) = 'returned for revision')
