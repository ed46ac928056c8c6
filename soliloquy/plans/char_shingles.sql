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
cands AS (
  SELECT document_ref, line_id, metadata.year AS year, c AS content, CAST(len(regexp_extract_all(c, '[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+')) AS BIGINT) AS word_count
  FROM (SELECT *, trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(content, '\A\[(.*)\](\n?)\z', '\1\2'), '(\\[\[\]])|[\[\]]', '\1', 'g'), '\A[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*\p{Nd}{1,2}:\p{Nd}{2}(?::\p{Nd}{2})?(?:[.,]\p{Nd}+)?[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*\z', ''), '\A[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*\p{Nd}{2},[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*\p{Nd}{3}[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ''), '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*\p{Nd}+[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*\p{Nd}{2}:[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*\z', ''), '<[^>]+>', '', 'g'), '&(?:[\p{L}\p{N}_]+|#\p{Nd}+);', '', 'g'), '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g')) AS c FROM turns WHERE regexp_matches(content, '[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]')))
SELECT document_ref, CAST(pos AS INTEGER) AS position, substr(content, pos + 1, 24) AS shingle
FROM (SELECT document_ref, content, unnest(range(greatest(length(content) - 23, 1))) AS pos FROM cands WHERE word_count >= 100)
