-- Per topic: files, questions, options, questions without an answer, answers matching no option.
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
SELECT topic,
       COUNT(DISTINCT file_path)::BIGINT AS files,
       COUNT(*)::BIGINT AS questions,
       SUM(COALESCE(len(options), 0))::BIGINT AS options,
       COUNT(*) FILTER (WHERE answer IS NULL)::BIGINT AS no_answer,
       COUNT(*) FILTER (WHERE answer IS NOT NULL AND NOT COALESCE(list_contains(options, answer), false))::BIGINT AS answer_not_in_options
FROM qs
GROUP BY topic
