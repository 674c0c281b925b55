-- Normalised device ids, their validity, decoded number, events and raw spellings.
WITH r AS (
    SELECT lower(regexp_replace(device_id, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS norm,
           device_id AS raw
    FROM device_events
    WHERE device_id IS NOT NULL
)
SELECT norm AS device_id,
       regexp_full_match(norm, '0x[0-9a-f]{13}') AS valid,
       CASE WHEN regexp_full_match(norm, '0x[0-9a-f]{13}') THEN CAST('0x' || substr(norm, 3) AS BIGINT) END AS device_number,
       COUNT(*)::BIGINT AS events,
       COUNT(DISTINCT raw)::BIGINT AS raw_variants
FROM r
GROUP BY norm
