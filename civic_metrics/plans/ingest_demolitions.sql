-- The demolition list with its start date and unit count typed.
SELECT record_id, address, program,
       try_strptime(demolition_start,
                    ['%Y-%m-%dT%H:%M:%S.%g', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d', '%m/%d/%Y']) AS demolition_start,
       CASE WHEN regexp_full_match(trim(units, E' \t\r\n'), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(units, E' \t\r\n') AS INTEGER) END AS units,
       x, y
FROM demolitions
