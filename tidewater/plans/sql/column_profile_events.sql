-- Per top-level column of device_events: rows, NULLs, distinct values and the value range as text.
SELECT CAST(1 AS INTEGER) AS position, 'id' AS column_name, COUNT(*)::BIGINT AS "rows",
       (COUNT(*) - COUNT(id))::BIGINT AS nulls, COUNT(DISTINCT id)::BIGINT AS distinct_values,
       CAST(MIN(id) AS VARCHAR) AS min_text, CAST(MAX(id) AS VARCHAR) AS max_text
FROM device_events
UNION ALL
SELECT CAST(2 AS INTEGER) AS position, 'device_id' AS column_name, COUNT(*)::BIGINT AS "rows",
       (COUNT(*) - COUNT(device_id))::BIGINT AS nulls, COUNT(DISTINCT device_id)::BIGINT AS distinct_values,
       CAST(MIN(device_id) AS VARCHAR) AS min_text, CAST(MAX(device_id) AS VARCHAR) AS max_text
FROM device_events
UNION ALL
SELECT CAST(3 AS INTEGER) AS position, 'country' AS column_name, COUNT(*)::BIGINT AS "rows",
       (COUNT(*) - COUNT(country))::BIGINT AS nulls, COUNT(DISTINCT country)::BIGINT AS distinct_values,
       CAST(MIN(country) AS VARCHAR) AS min_text, CAST(MAX(country) AS VARCHAR) AS max_text
FROM device_events
UNION ALL
SELECT CAST(4 AS INTEGER) AS position, 'manufacturer' AS column_name, COUNT(*)::BIGINT AS "rows",
       (COUNT(*) - COUNT(manufacturer))::BIGINT AS nulls, COUNT(DISTINCT manufacturer)::BIGINT AS distinct_values,
       CAST(MIN(manufacturer) AS VARCHAR) AS min_text, CAST(MAX(manufacturer) AS VARCHAR) AS max_text
FROM device_events
UNION ALL
SELECT CAST(5 AS INTEGER) AS position, 'model_line' AS column_name, COUNT(*)::BIGINT AS "rows",
       (COUNT(*) - COUNT(model_line))::BIGINT AS nulls, COUNT(DISTINCT model_line)::BIGINT AS distinct_values,
       CAST(MIN(model_line) AS VARCHAR) AS min_text, CAST(MAX(model_line) AS VARCHAR) AS max_text
FROM device_events
UNION ALL
SELECT CAST(6 AS INTEGER) AS position, 'event_type' AS column_name, COUNT(*)::BIGINT AS "rows",
       (COUNT(*) - COUNT(event_type))::BIGINT AS nulls, COUNT(DISTINCT event_type)::BIGINT AS distinct_values,
       CAST(MIN(event_type) AS VARCHAR) AS min_text, CAST(MAX(event_type) AS VARCHAR) AS max_text
FROM device_events
UNION ALL
SELECT CAST(7 AS INTEGER) AS position, 'event_ts' AS column_name, COUNT(*)::BIGINT AS "rows",
       (COUNT(*) - COUNT(event_ts))::BIGINT AS nulls, COUNT(DISTINCT event_ts)::BIGINT AS distinct_values,
       strftime(MIN(event_ts) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS min_text, strftime(MAX(event_ts) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS max_text
FROM device_events
UNION ALL
SELECT CAST(8 AS INTEGER) AS position, 'nestedColumn' AS column_name, COUNT(*)::BIGINT AS "rows",
       (COUNT(*) - COUNT(nestedColumn))::BIGINT AS nulls, COUNT(DISTINCT nestedColumn)::BIGINT AS distinct_values,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text
FROM device_events
UNION ALL
SELECT CAST(9 AS INTEGER) AS position, 'arrayColumn' AS column_name, COUNT(*)::BIGINT AS "rows",
       (COUNT(*) - COUNT(arrayColumn))::BIGINT AS nulls, COUNT(DISTINCT arrayColumn)::BIGINT AS distinct_values,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text
FROM device_events
UNION ALL
SELECT CAST(10 AS INTEGER) AS position, 'source_file' AS column_name, COUNT(*)::BIGINT AS "rows",
       (COUNT(*) - COUNT(source_file))::BIGINT AS nulls, COUNT(DISTINCT source_file)::BIGINT AS distinct_values,
       CAST(MIN(source_file) AS VARCHAR) AS min_text, CAST(MAX(source_file) AS VARCHAR) AS max_text
FROM device_events
UNION ALL
SELECT CAST(11 AS INTEGER) AS position, 'arrival_ts' AS column_name, COUNT(*)::BIGINT AS "rows",
       (COUNT(*) - COUNT(arrival_ts))::BIGINT AS nulls, COUNT(DISTINCT arrival_ts)::BIGINT AS distinct_values,
       strftime(MIN(arrival_ts) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS min_text, strftime(MAX(arrival_ts) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS max_text
FROM device_events
