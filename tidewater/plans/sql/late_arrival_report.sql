-- Per UTC arrival day: rows, rows landing more than an hour after their event, worst lateness.
SELECT CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE) AS arrival_date,
       COUNT(*)::BIGINT AS "rows",
       COUNT(*) FILTER (WHERE lateness > 3600)::BIGINT AS late_rows,
       MAX(lateness)::BIGINT AS max_lateness_s
FROM (
    SELECT arrival_ts,
           CAST(trunc((epoch_us(arrival_ts) - epoch_us(event_ts)) / 1000000.0) AS BIGINT) AS lateness
    FROM device_events
) t
GROUP BY 1
