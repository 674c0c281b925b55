-- Daily events and distinct devices per normalised country and event type, after removing
-- redelivered copies of a record.
WITH d AS (
    SELECT DISTINCT id, device_id, country, manufacturer, model_line, event_type, event_ts, nestedColumn, arrayColumn
    FROM device_events
)
SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date,
       NULLIF(upper(regexp_replace(country, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')), '') AS country,
       lower(regexp_replace(event_type, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS event_type,
       COUNT(*)::BIGINT AS events,
       COUNT(DISTINCT lower(regexp_replace(device_id, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')))::BIGINT AS devices
FROM d
GROUP BY 1, 2, 3
