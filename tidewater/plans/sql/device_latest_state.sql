-- Each device's state from its latest activation or deactivation (ties: larger id, NULL
-- lowest, then deactivation).
WITH s AS (
    SELECT lower(regexp_replace(device_id, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS device_id,
           event_ts,
           id,
           lower(regexp_replace(event_type, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) = 'deactivation' AS is_deact
    FROM device_events
    WHERE device_id IS NOT NULL AND event_ts IS NOT NULL
      AND lower(regexp_replace(event_type, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) IN ('activation', 'deactivation')
), r AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_ts DESC, id DESC NULLS LAST, is_deact DESC) AS rn
    FROM s
)
SELECT device_id, CASE WHEN is_deact THEN 'inactive' ELSE 'active' END AS state, event_ts AS since_ts
FROM r
WHERE rn = 1
