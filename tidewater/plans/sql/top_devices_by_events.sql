-- The ten devices with most events (ties: smaller id) and their share of rows with a device.
WITH c AS (
    SELECT lower(regexp_replace(device_id, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS device_id, COUNT(*) AS events
    FROM device_events
    WHERE device_id IS NOT NULL
    GROUP BY 1
), t AS (SELECT SUM(events) AS total FROM c)
SELECT CAST(row_number() OVER (ORDER BY events DESC, device_id ASC) AS INTEGER) AS rank,
       device_id,
       events::BIGINT AS events,
       events / total AS share
FROM c, t
ORDER BY events DESC, device_id ASC
LIMIT 10
