WITH lines AS (SELECT DISTINCT line_uid, source_file, text FROM dump_lines),
files AS (
  SELECT source_file,
         replace(replace(string_agg(text, chr(10) ORDER BY line_uid), chr(13) || chr(10), chr(10)), chr(13), chr(10)) AS content
  FROM lines GROUP BY source_file),
parts AS (
  SELECT source_file, nullif(regexp_extract(split_part(source_file, '/', 1), '^v([0-9]{4})', 1), '') AS year, string_split(content, '-') AS p FROM files),
chunks AS (
  SELECT source_file, year, unnest(p) AS chunk, unnest(range(len(p))) AS chunk_no FROM parts WHERE year IS NOT NULL),
turns AS (
  SELECT 'subs-es-' || year || '-line-' || chunk_no AS document_ref,
         regexp_replace(chunk, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS content,
         struct_pack(family := 'SUBS ES', year := year, source_file := source_file) AS metadata,
         CAST(chunk_no AS BIGINT) AS line_id,
         regexp_extract(source_file, '[^/]*$') AS file_name
  FROM chunks),
new AS (SELECT document_ref, content, metadata, line_id, file_name FROM turns WHERE regexp_matches(content, '[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]')),
old AS (SELECT DISTINCT * FROM saved_turns)
SELECT * FROM old WHERE document_ref NOT IN (SELECT document_ref FROM new)
UNION ALL
SELECT * FROM new
