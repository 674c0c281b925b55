-- Silver recomputed from its named upstream: id as a 32-bit int, four columns, id > 5.
SELECT TRY_CAST(id AS INTEGER) AS id, nestedColumn, country, event_ts
FROM device_events
WHERE TRY_CAST(id AS INTEGER) IS NOT NULL AND TRY_CAST(id AS INTEGER) > 5
