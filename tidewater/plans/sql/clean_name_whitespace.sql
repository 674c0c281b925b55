-- Every run of the six ASCII white-space characters becomes one space; nothing is trimmed.
SELECT record_id, age, regexp_replace(name, '[ \t\n\x0B\f\r]+', ' ', 'g') AS name
FROM name_records
