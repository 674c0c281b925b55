-- Ids per reconciliation status, every status listed.
WITH e AS (SELECT DISTINCT id, amount, units, booked_ts FROM amounts_expected),
a AS (SELECT DISTINCT id, amount, units, booked_ts FROM amounts_actual),
ek AS (SELECT id, COUNT(*) AS n, any_value(amount) AS amount, any_value(units) AS units, any_value(booked_ts) AS booked_ts FROM e GROUP BY id),
ak AS (SELECT id, COUNT(*) AS n, any_value(amount) AS amount, any_value(units) AS units, any_value(booked_ts) AS booked_ts FROM a GROUP BY id),
j AS (
    SELECT COALESCE(ek.id, ak.id) AS id, ek.n AS en, ak.n AS an,
           ek.amount AS ea, ak.amount AS aa, ek.units AS eu, ak.units AS au, ek.booked_ts AS et, ak.booked_ts AS at_
    FROM ek FULL OUTER JOIN ak ON ek.id IS NOT DISTINCT FROM ak.id
),
s AS (
    SELECT *,
           CASE WHEN COALESCE(en > 1, false) OR COALESCE(an > 1, false) THEN 'duplicate_key'
                WHEN an IS NULL THEN 'missing'
                WHEN en IS NULL THEN 'extra'
                WHEN eu IS DISTINCT FROM au OR et IS DISTINCT FROM at_ THEN 'changed'
                WHEN (ea IS NULL AND aa IS NULL) OR (isnan(ea) AND isnan(aa)) OR ea = aa
                     OR (isfinite(ea) AND isfinite(aa) AND abs(aa - ea) <= 1e-8 + 1e-5 * abs(ea)) THEN 'equal'
                ELSE 'changed' END AS status
    FROM j
)
SELECT st.status, COUNT(s.status)::BIGINT AS ids
FROM (VALUES ('equal'), ('changed'), ('missing'), ('extra'), ('duplicate_key')) AS st(status)
LEFT JOIN s ON s.status = st.status
GROUP BY st.status
