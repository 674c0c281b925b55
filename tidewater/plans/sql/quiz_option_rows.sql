-- One row per option of each question, 1-based position, marking the answer.
WITH f AS (SELECT file_path, content::JSON AS doc FROM quiz_files WHERE json_valid(content)),
o AS (SELECT file_path, doc FROM f WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.quiz') = 'OBJECT'),
t AS (SELECT file_path, unnest(map_entries(CAST(json_extract(doc, '$.quiz') AS MAP(VARCHAR, JSON)))) AS e FROM o),
k AS (
    SELECT file_path, e.key AS topic, unnest(map_entries(CAST(e.value AS MAP(VARCHAR, JSON)))) AS q
    FROM t WHERE json_type(e.value) = 'OBJECT'
),
qs AS (
    SELECT file_path, topic, q.key AS question_key,
           json_extract_string(q.value, '$.question') AS question,
           CAST(json_extract(q.value, '$.options') AS VARCHAR[]) AS options,
           json_extract_string(q.value, '$.answer') AS answer
    FROM k
)
, opts AS (
    SELECT file_path, topic, question_key, answer, unnest(options) AS option, unnest(generate_series(1, len(options))) AS position
    FROM qs WHERE options IS NOT NULL AND len(options) > 0
)
SELECT file_path, topic, question_key, CAST(position AS INTEGER) AS position, option,
       COALESCE(option = answer, false) AS is_answer
FROM opts
