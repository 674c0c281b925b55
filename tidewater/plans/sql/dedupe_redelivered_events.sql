-- Each record (all columns but source_file and arrival_ts) once, as its first arrival.
WITH g AS (
    SELECT id, device_id, country, manufacturer, model_line, event_type, event_ts, nestedColumn, arrayColumn,
           min({'a': arrival_ts, 's': source_file}) AS first_copy
    FROM device_events
    GROUP BY ALL
)
SELECT id, device_id, country, manufacturer, model_line, event_type, event_ts, nestedColumn, arrayColumn,
       first_copy.s AS source_file, first_copy.a AS arrival_ts
FROM g
