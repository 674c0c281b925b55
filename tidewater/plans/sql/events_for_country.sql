-- Device events whose country is exactly 'FR'.
SELECT * FROM device_events WHERE country = 'FR'
