-- Passed and failed rows per applicable stored rule row; gold rules see the stored silver rows.
-- Rule flags per row.  NaN is the largest double, so it fails '< 1' (stated explicitly).  The stored rules applicable to each stage are those rows of the fixed
-- rules table whose tag matches exactly, whose constraint is present, parses, and uses only the
-- stage's columns.
WITH s AS (
    SELECT TRY_CAST(id AS INTEGER) AS id, nestedColumn, country, event_ts FROM device_events
), f AS (
    SELECT *,
           COALESCE(id IS NOT NULL AND id > 5, false) AS inline_silver,
           COALESCE(country IS NOT NULL, false) AND COALESCE(country != 'MX', false) AS inline_gold,
           COALESCE(id IS NOT NULL AND id > 0, false) AS s_valid_id,
           COALESCE(event_ts IS NOT NULL, false) AS s_valid_ts_1,
           COALESCE(event_ts >= TIMESTAMPTZ '2020-01-01 00:00:00+00', false) AS s_valid_ts_2,
           COALESCE(nestedColumn.subfield1 BETWEEN 0 AND 9, false) AS s_valid_nested,
           COALESCE(NOT isnan(nestedColumn.subfield2) AND nestedColumn.subfield2 >= 0 AND nestedColumn.subfield2 < 1, false) AS s_sub2_range,
           COALESCE(country IS NOT NULL, false) AS g_valid_country,
           COALESCE(country != 'MX', false) AS g_drop_if_mexico,
           COALESCE(id < 2000000000, false) AS g_unnamed
    FROM s
), g AS (
    SELECT *,
           s_valid_id AND s_valid_ts_1 AND s_valid_ts_2 AND s_valid_nested AND s_sub2_range AS stored_silver,
           g_valid_country AND g_drop_if_mexico AND g_unnamed AS stored_gold
    FROM f
)
, r AS (
    SELECT 'iot_events_silver' AS tag, 'valid_id' AS name, 'id IS NOT NULL AND id > 0' AS "constraint",
           COUNT(*) AS evaluated, COUNT(*) FILTER (WHERE s_valid_id) AS passed FROM g
    UNION ALL SELECT 'iot_events_silver', 'valid_ts', 'event_ts IS NOT NULL', COUNT(*), COUNT(*) FILTER (WHERE s_valid_ts_1) FROM g
    UNION ALL SELECT 'iot_events_silver', 'valid_ts', 'event_ts >= TIMESTAMP''2020-01-01 00:00:00''', COUNT(*), COUNT(*) FILTER (WHERE s_valid_ts_2) FROM g
    UNION ALL SELECT 'iot_events_silver', 'valid_nested', 'nestedColumn.subfield1 BETWEEN 0 AND 9', COUNT(*), COUNT(*) FILTER (WHERE s_valid_nested) FROM g
    UNION ALL SELECT 'iot_events_silver', 'sub2_range', 'nestedColumn.subfield2 >= 0 AND nestedColumn.subfield2 < 1', COUNT(*), COUNT(*) FILTER (WHERE s_sub2_range) FROM g
    UNION ALL SELECT 'iot_events_gold', 'valid_country', 'country IS NOT NULL', COUNT(*) FILTER (WHERE stored_silver), COUNT(*) FILTER (WHERE stored_silver AND g_valid_country) FROM g
    UNION ALL SELECT 'iot_events_gold', 'drop_if_mexico', 'country != ''MX''', COUNT(*) FILTER (WHERE stored_silver), COUNT(*) FILTER (WHERE stored_silver AND g_drop_if_mexico) FROM g
    UNION ALL SELECT 'iot_events_gold', NULL, 'id < 2000000000', COUNT(*) FILTER (WHERE stored_silver), COUNT(*) FILTER (WHERE stored_silver AND g_unnamed) FROM g
)
SELECT tag, name, "constraint", evaluated::BIGINT AS evaluated, passed::BIGINT AS passed, (evaluated - passed)::BIGINT AS failed FROM r
