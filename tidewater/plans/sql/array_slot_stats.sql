-- Per 1-based array position: non-NULL elements and their min, max and mean.
SELECT CAST(pos AS INTEGER) AS position,
       COUNT(v)::BIGINT AS "values",
       MIN(v) AS min_value,
       MAX(v) AS max_value,
       AVG(v) AS mean_value
FROM (
    SELECT unnest(arrayColumn) AS v, unnest(range(1, len(arrayColumn) + 1)) AS pos
    FROM device_events
    WHERE arrayColumn IS NOT NULL
) t
GROUP BY pos
