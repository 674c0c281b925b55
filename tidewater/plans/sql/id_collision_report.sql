-- Ids carried by two or more distinct records.
WITH r AS (
    SELECT id, device_id, country, manufacturer, model_line, event_type, event_ts, nestedColumn, arrayColumn,
           COUNT(*) AS n, MIN(arrival_ts) AS lo, MAX(arrival_ts) AS hi
    FROM device_events
    WHERE id IS NOT NULL
    GROUP BY ALL
)
SELECT id, SUM(n)::BIGINT AS "rows", COUNT(*)::BIGINT AS records, MIN(lo) AS first_arrival, MAX(hi) AS last_arrival
FROM r
GROUP BY id
HAVING COUNT(*) >= 2
