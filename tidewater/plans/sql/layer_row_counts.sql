-- Rows reaching bronze, silver and gold under the inline and the stored rule presets.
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
SELECT 'inline' AS preset, 'bronze' AS layer, COUNT(*)::BIGINT AS "rows" FROM g
UNION ALL SELECT 'inline', 'silver', COUNT(*) FILTER (WHERE inline_silver)::BIGINT FROM g
UNION ALL SELECT 'inline', 'gold', COUNT(*) FILTER (WHERE inline_silver AND inline_gold)::BIGINT FROM g
UNION ALL SELECT 'stored', 'bronze', COUNT(*)::BIGINT FROM g
UNION ALL SELECT 'stored', 'silver', COUNT(*) FILTER (WHERE stored_silver)::BIGINT FROM g
UNION ALL SELECT 'stored', 'gold', COUNT(*) FILTER (WHERE stored_silver AND stored_gold)::BIGINT FROM g
