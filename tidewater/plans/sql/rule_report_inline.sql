-- Passed and failed rows per stage and inline rule.
WITH s AS (SELECT TRY_CAST(id AS INTEGER) AS id, country FROM device_events),
g AS (SELECT * FROM s WHERE id IS NOT NULL AND id > 5)
SELECT 'silver' AS stage, 'valid_id' AS rule, COUNT(*)::BIGINT AS evaluated,
       COUNT(*) FILTER (WHERE id IS NOT NULL AND id > 5)::BIGINT AS passed,
       COUNT(*) FILTER (WHERE NOT COALESCE(id IS NOT NULL AND id > 5, false))::BIGINT AS failed
FROM s
UNION ALL
SELECT 'gold', 'valid_country', COUNT(*)::BIGINT, COUNT(*) FILTER (WHERE country IS NOT NULL)::BIGINT,
       COUNT(*) FILTER (WHERE country IS NULL)::BIGINT
FROM g
UNION ALL
SELECT 'gold', 'drop_if_mexico', COUNT(*)::BIGINT, COUNT(*) FILTER (WHERE country != 'MX')::BIGINT,
       COUNT(*) FILTER (WHERE NOT COALESCE(country != 'MX', false))::BIGINT
FROM g
