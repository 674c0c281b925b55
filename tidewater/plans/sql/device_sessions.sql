-- Sessions of each device's deduplicated events, split where consecutive events are more than
-- 30 minutes apart.
WITH d AS (
    SELECT DISTINCT id, device_id, country, manufacturer, model_line, event_type, event_ts, nestedColumn, arrayColumn
    FROM device_events
), e AS (
    SELECT lower(regexp_replace(device_id, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS dev, event_ts
    FROM d
    WHERE device_id IS NOT NULL AND event_ts IS NOT NULL
), f AS (
    SELECT dev, event_ts,
           CASE WHEN lag(event_ts) OVER w IS NULL OR event_ts - lag(event_ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
    FROM e
    WINDOW w AS (PARTITION BY dev ORDER BY event_ts)
), g AS (
    SELECT dev, event_ts, SUM(starts) OVER (PARTITION BY dev ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS sid
    FROM f
)
SELECT dev AS device_id, MIN(event_ts) AS start_ts, MAX(event_ts) AS end_ts, COUNT(*)::BIGINT AS events
FROM g
GROUP BY dev, sid
