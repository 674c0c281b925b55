-- Struct fields and the first three array slots as top-level columns.
SELECT id,
       nestedColumn.subfield1 AS sub1,
       nestedColumn.subfield2 AS sub2,
       nestedColumn.subfield3 AS sub3,
       arrayColumn[1] AS slot1,
       arrayColumn[2] AS slot2,
       arrayColumn[3] AS slot3
FROM device_events
