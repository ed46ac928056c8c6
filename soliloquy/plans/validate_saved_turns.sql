WITH g AS (
  SELECT document_ref, count(*) AS copies, count(DISTINCT (content, metadata, line_id, file_name)) AS variants,
         any_value(content) AS content, any_value(metadata) AS metadata, any_value(line_id) AS line_id
  FROM saved_turns GROUP BY document_ref),
p AS (SELECT document_ref, CAST(copies AS BIGINT) AS copies,
  CASE WHEN variants > 1 THEN 'conflict'
       WHEN document_ref IS DISTINCT FROM ('subs-es-' || metadata.year || '-line-' || line_id) THEN 'bad_ref'
       WHEN content IS NULL OR NOT regexp_matches(content, '[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]') OR regexp_replace(content, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') <> content THEN 'blank'
       WHEN copies > 1 THEN 'repeated' END AS problem FROM g)
SELECT * FROM p WHERE problem IS NOT NULL
