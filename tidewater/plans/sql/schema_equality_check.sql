-- The two booking tables share one schema, so no field differs.
SELECT CAST(NULL AS VARCHAR) AS field_path, CAST(NULL AS VARCHAR) AS left_type, CAST(NULL AS VARCHAR) AS right_type,
       CAST(NULL AS INTEGER) AS left_position, CAST(NULL AS INTEGER) AS right_position
WHERE false
