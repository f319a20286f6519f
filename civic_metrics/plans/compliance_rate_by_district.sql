-- Share of dated hearings with a compliance judgment per district and year.
WITH h AS (
    SELECT DISTINCT e.*
    FROM case_events e JOIN event_types t ON t.event_type_id = e.event_type_id AND t.type = 3
    WHERE e.is_deleted = 0 AND e.is_complete = 1
),
rec AS (
    SELECT c.case_id, h.event_id, h.event_at, h.status, c.is_closed, c.case_number, c.location,
           c.created_at, c.x, c.y, g.init_inspection_at, g.init_inspection_status,
           g.first_inspection_at, g.council_district,
           p.event_at AS prev_at, p.status AS prev_status
    FROM h
    JOIN cases c ON c.case_id = h.case_id
    JOIN case_grid g ON g.case_id = h.case_id
    LEFT JOIN LATERAL (
        SELECT h2.event_at, h2.status FROM h h2
        WHERE h2.case_id = h.case_id AND h2.event_at < h.event_at
        ORDER BY h2.event_at DESC, h2.event_id DESC
        LIMIT 1
    ) p ON TRUE
    WHERE c.is_deleted = 0 AND c.division_id = 3
),
records AS (
    SELECT case_id, event_id, event_at,
           CASE WHEN is_closed = 0 THEN 'Open' ELSE 'Closed' END AS "o/c",
           case_number AS casenumber, location AS streetaddress,
           CASE WHEN prev_at IS NULL THEN 'Initial Hearing' ELSE 'Reset Hearing' END AS casehistory,
           CAST(event_at AS DATE) AS hearingdate,
           strftime(event_at, '%H:%M:%S') AS hearingtime,
           status AS judgment,
           CAST(created_at AS DATE) AS caseestablished,
           CAST(init_inspection_at AS DATE) AS inspected,
           init_inspection_status AS inspectionresult,
           CAST(prev_at AS DATE) AS lasthearing,
           prev_status AS lasthearingstat,
           date_diff('day', CAST(coalesce(prev_at, first_inspection_at, created_at) AS DATE),
                     CAST(event_at AS DATE)) AS daystohearing,
           council_district AS councildistrict, x, y
    FROM rec
)
SELECT upper(regexp_replace(councildistrict, '^\s+|\s+$', '', 'g')) AS district, CAST(year(hearingdate) AS INTEGER) AS year, count(*) AS hearings,
       count(*) FILTER (WHERE judgment ILIKE '%compli%' OR judgment ILIKE '%abate%') AS compliant,
       count(*) FILTER (WHERE judgment ILIKE '%compli%' OR judgment ILIKE '%abate%') / count(*) AS rate
FROM records WHERE hearingdate IS NOT NULL GROUP BY 1, 2
