-- Every device event, read back from the streamed JSON folder.
SELECT * FROM device_events
