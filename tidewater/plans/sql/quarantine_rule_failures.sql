-- Device events that do not reach gold, with the stage and the sorted names of failed rules.
WITH s AS (
    SELECT *,
           COALESCE(TRY_CAST(id AS INTEGER) IS NOT NULL AND TRY_CAST(id AS INTEGER) > 5, false) AS silver_ok,
           COALESCE(country IS NOT NULL, false) AS country_ok,
           COALESCE(country != 'MX', false) AS mexico_ok
    FROM device_events
)
SELECT id, device_id, country, manufacturer, model_line, event_type, event_ts, nestedColumn, arrayColumn,
       source_file, arrival_ts,
       CASE WHEN NOT silver_ok THEN 'silver' ELSE 'gold' END AS dropped_at,
       CASE WHEN NOT silver_ok THEN ['valid_id']
            ELSE list_sort(list_filter([CASE WHEN NOT mexico_ok THEN 'drop_if_mexico' END,
                                        CASE WHEN NOT country_ok THEN 'valid_country' END], lambda x: x IS NOT NULL)) END AS failed_rules
FROM s
WHERE NOT silver_ok OR NOT (country_ok AND mexico_ok)
