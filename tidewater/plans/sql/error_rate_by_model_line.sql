-- Share of device-error events per model line as stored.
WITH d AS (
    SELECT DISTINCT id, device_id, country, manufacturer, model_line, event_type, event_ts, nestedColumn, arrayColumn
    FROM device_events
)
SELECT model_line,
       COUNT(*)::BIGINT AS events,
       COUNT(*) FILTER (WHERE lower(regexp_replace(event_type, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) = 'device error')::BIGINT AS errors,
       COUNT(*) FILTER (WHERE lower(regexp_replace(event_type, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) = 'device error') / COUNT(*) AS error_rate,
       COUNT(DISTINCT lower(regexp_replace(device_id, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')))::BIGINT AS devices
FROM d
WHERE model_line IS NOT NULL AND event_type IS NOT NULL
GROUP BY model_line
