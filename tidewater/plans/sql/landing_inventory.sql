-- Per landed file: modification time, lines, non-blank lines and bytes.
WITH d AS (SELECT DISTINCT ON (file_path, line_no) file_path, line_no, line, modified_ts FROM landing_lines)
SELECT file_path,
       MAX(modified_ts) AS modified_ts,
       COUNT(*)::BIGINT AS lines,
       COUNT(*) FILTER (WHERE NOT regexp_full_match(line, '[ \t\n\x0B\f\r]*'))::BIGINT AS records,
       SUM(strlen(line) + 1)::BIGINT AS bytes
FROM d
GROUP BY file_path
