-- Events per normalised (manufacturer, country), per manufacturer, and in total.
SELECT m AS manufacturer,
       c AS country,
       CAST(CASE grouping(m, c) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
       COUNT(*)::BIGINT AS events
FROM (
    SELECT lower(regexp_replace(regexp_replace(manufacturer, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[ \t\n\x0B\f\r]+', ' ', 'g')) AS m,
           NULLIF(upper(regexp_replace(country, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')), '') AS c
    FROM device_events
) t
GROUP BY ROLLUP (m, c)
