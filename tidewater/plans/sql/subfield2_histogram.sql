-- Events per tenth of nestedColumn.subfield2; NULL and NaN form bucket NULL.
SELECT CASE WHEN nestedColumn.subfield2 IS NOT NULL AND NOT isnan(nestedColumn.subfield2)
            THEN CAST(floor(nestedColumn.subfield2 * 10) AS BIGINT) END AS bucket,
       COUNT(*)::BIGINT AS "rows"
FROM device_events
GROUP BY 1
