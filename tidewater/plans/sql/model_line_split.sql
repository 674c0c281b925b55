-- Events and distinct normalised devices per (product line, serial) parsed from model_line.
SELECT CASE WHEN regexp_full_match(model_line, '[A-Za-z]+#[0-9]+') THEN regexp_extract(model_line, '^([A-Za-z]+)#', 1) END AS line,
       CASE WHEN regexp_full_match(model_line, '[A-Za-z]+#[0-9]+') THEN TRY_CAST(regexp_extract(model_line, '#([0-9]+)$', 1) AS INTEGER) END AS serial,
       COUNT(*)::BIGINT AS events,
       COUNT(DISTINCT lower(regexp_replace(device_id, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')))::BIGINT AS devices
FROM device_events
GROUP BY 1, 2
