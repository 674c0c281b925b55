-- One row per non-NULL id: the latest arrival (ties: largest source_file, then largest event_ts).
SELECT id, device_id, country, manufacturer, model_line, event_type, event_ts, nestedColumn, arrayColumn, source_file, arrival_ts
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY arrival_ts DESC, source_file DESC, event_ts DESC NULLS LAST,
                 device_id DESC NULLS LAST, country DESC NULLS LAST, manufacturer DESC NULLS LAST,
                 model_line DESC NULLS LAST, event_type DESC NULLS LAST
    ) AS k
    FROM device_events
    WHERE id IS NOT NULL
) t
WHERE k = 1
