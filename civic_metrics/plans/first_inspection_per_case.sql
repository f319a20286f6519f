-- Earliest live completed inspection of every case (undated first, then smallest id).
SELECT c.case_id, f.inspection_id, f.inspected_at
FROM cases c
LEFT JOIN LATERAL (
    SELECT i.inspection_id, i.inspected_at FROM inspections i
    WHERE i.case_id = c.case_id AND i.is_deleted = 0 AND i.is_complete = 1
    ORDER BY i.inspected_at ASC NULLS FIRST, i.inspection_id ASC
    LIMIT 1
) f ON TRUE
