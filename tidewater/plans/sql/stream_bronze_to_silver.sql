-- Silver fed as a stream from the append-only events: the same rows as batch silver.
SELECT TRY_CAST(id AS INTEGER) AS id, nestedColumn, country, event_ts
FROM device_events
WHERE TRY_CAST(id AS INTEGER) IS NOT NULL AND TRY_CAST(id AS INTEGER) > 5
