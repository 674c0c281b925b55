-- Per landing file: rows, exact repeats, distinct and NULL ids, arrival span, redelivery.
WITH g AS (
    SELECT id, device_id, country, manufacturer, model_line, event_type, event_ts, nestedColumn, arrayColumn,
           source_file, arrival_ts, COUNT(*) AS n
    FROM device_events
    GROUP BY ALL
)
SELECT source_file,
       SUM(n)::BIGINT AS "rows",
       (SUM(n) - COUNT(*))::BIGINT AS repeated_rows,
       COUNT(DISTINCT id)::BIGINT AS distinct_ids,
       COALESCE(SUM(n) FILTER (WHERE id IS NULL), 0)::BIGINT AS null_ids,
       MIN(arrival_ts) AS first_arrival,
       MAX(arrival_ts) AS last_arrival,
       contains(source_file, '/retry/') AS redelivery
FROM g
GROUP BY source_file
