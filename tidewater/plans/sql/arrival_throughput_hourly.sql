-- Rows, files, devices and redelivered rows per UTC arrival hour.
SELECT date_trunc('hour', arrival_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS arrival_hour,
       COUNT(*)::BIGINT AS "rows",
       COUNT(DISTINCT source_file)::BIGINT AS files,
       COUNT(DISTINCT lower(regexp_replace(device_id, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')))::BIGINT AS devices,
       COUNT(*) FILTER (WHERE contains(source_file, '/retry/'))::BIGINT AS retry_rows
FROM device_events
GROUP BY 1
