-- A newly created table holds exactly the device events.
SELECT * FROM device_events
