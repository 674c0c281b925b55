-- Stored rules of the silver tag, flagging names used more than once.
SELECT name, "constraint", (name IS NOT NULL AND COUNT(*) OVER (PARTITION BY name) > 1) AS duplicate_name
FROM quality_rules
WHERE tag = 'iot_events_silver'
