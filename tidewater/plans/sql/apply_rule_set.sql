-- Device events passing valid_id, valid_country and drop_if_mexico.
SELECT * FROM device_events
WHERE id IS NOT NULL AND id > 5 AND country IS NOT NULL AND country != 'MX'
