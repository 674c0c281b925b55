-- One row per normalised device from deduplicated events: most frequent normalised country,
-- manufacturer (title-cased words) and model line (ties: smallest value), activity span,
-- events, and rows whose non-empty attributes differ from the chosen ones.
WITH d AS (
    SELECT DISTINCT id, device_id, country, manufacturer, model_line, event_type, event_ts, nestedColumn, arrayColumn
    FROM device_events
), r AS (
    SELECT lower(regexp_replace(device_id, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS dev,
           NULLIF(upper(regexp_replace(country, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')), '') AS c,
           NULLIF(array_to_string(list_transform(
               string_split(lower(regexp_replace(manufacturer, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')), ' '),
               lambda w: upper(w[1:1]) || w[2:]), ' '), '') AS m,
           NULLIF(model_line, '') AS ml,
           event_ts
    FROM d
    WHERE device_id IS NOT NULL
), mc AS (
    SELECT dev, c FROM (
        SELECT dev, c, row_number() OVER (PARTITION BY dev ORDER BY COUNT(*) DESC, c ASC) AS k
        FROM r WHERE c IS NOT NULL GROUP BY dev, c) WHERE k = 1
), mm AS (
    SELECT dev, m FROM (
        SELECT dev, m, row_number() OVER (PARTITION BY dev ORDER BY COUNT(*) DESC, m ASC) AS k
        FROM r WHERE m IS NOT NULL GROUP BY dev, m) WHERE k = 1
), ml AS (
    SELECT dev, ml FROM (
        SELECT dev, ml, row_number() OVER (PARTITION BY dev ORDER BY COUNT(*) DESC, ml ASC) AS k
        FROM r WHERE ml IS NOT NULL GROUP BY dev, ml) WHERE k = 1
)
SELECT r.dev AS device_id,
       any_value(mc.c) AS country,
       any_value(mm.m) AS manufacturer,
       any_value(ml.ml) AS model_line,
       MIN(r.event_ts) AS first_event_ts,
       MAX(r.event_ts) AS last_event_ts,
       COUNT(*)::BIGINT AS events,
       COUNT(*) FILTER (WHERE (r.c IS NOT NULL AND r.c IS DISTINCT FROM mc.c)
                           OR (r.m IS NOT NULL AND r.m IS DISTINCT FROM mm.m)
                           OR (r.ml IS NOT NULL AND r.ml IS DISTINCT FROM ml.ml))::BIGINT AS conflicts
FROM r
LEFT JOIN mc ON mc.dev = r.dev
LEFT JOIN mm ON mm.dev = r.dev
LEFT JOIN ml ON ml.dev = r.dev
GROUP BY r.dev
