-- Distinct booking rows whose count differs between expected and actual, with both counts.
WITH u AS (
    SELECT id, amount, units, booked_ts, 0 AS side FROM amounts_expected
    UNION ALL
    SELECT id, amount, units, booked_ts, 1 AS side FROM amounts_actual
)
SELECT id, amount, units, booked_ts,
       COUNT(*) FILTER (WHERE side = 0)::BIGINT AS expected_count,
       COUNT(*) FILTER (WHERE side = 1)::BIGINT AS actual_count
FROM u
GROUP BY id, amount, units, booked_ts
HAVING COUNT(*) FILTER (WHERE side = 0) <> COUNT(*) FILTER (WHERE side = 1)
