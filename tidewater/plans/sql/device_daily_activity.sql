-- Per device and UTC day: events, distinct event types, first and last event time.
WITH d AS (
    SELECT DISTINCT id, device_id, country, manufacturer, model_line, event_type, event_ts, nestedColumn, arrayColumn
    FROM device_events
)
SELECT lower(regexp_replace(device_id, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS device_id,
       CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date,
       COUNT(*)::BIGINT AS events,
       COUNT(DISTINCT lower(regexp_replace(event_type, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')))::BIGINT AS event_types,
       MIN(event_ts) AS first_ts,
       MAX(event_ts) AS last_ts
FROM d
WHERE device_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY 1, 2
