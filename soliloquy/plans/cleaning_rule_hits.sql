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
steps AS (SELECT *, trim(regexp_replace(s7, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g')) AS s8 FROM (SELECT *, regexp_replace(s6, '&(?:[\p{L}\p{N}_]+|#\p{Nd}+);', '', 'g') AS s7 FROM (SELECT *, regexp_replace(s5, '<[^>]+>', '', 'g') AS s6 FROM (SELECT *, regexp_replace(s4, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*\p{Nd}+[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*\p{Nd}{2}:[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*\z', '') AS s5 FROM (SELECT *, regexp_replace(s3, '\A[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*\p{Nd}{2},[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*\p{Nd}{3}[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', '') AS s4 FROM (SELECT *, regexp_replace(s2, '\A[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*\p{Nd}{1,2}:\p{Nd}{2}(?::\p{Nd}{2})?(?:[.,]\p{Nd}+)?[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*\z', '') AS s3 FROM (SELECT *, regexp_replace(s1, '(\\[\[\]])|[\[\]]', '\1', 'g') AS s2 FROM (SELECT *, regexp_replace(s0, '\A\[(.*)\](\n?)\z', '\1\2') AS s1 FROM (SELECT metadata.year AS year, content AS s0 FROM turns WHERE regexp_matches(content, '[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]'))))))))))
SELECT year, 'unwrap_stage_direction' AS rule, CAST(sum(CASE WHEN s0 IS DISTINCT FROM s1 THEN 1 ELSE 0 END) AS BIGINT) AS turns, CAST(sum(CASE WHEN s0 IS DISTINCT FROM s1 THEN length(s0) - length(s1) ELSE 0 END) AS BIGINT) AS chars_removed FROM steps GROUP BY year
UNION ALL
SELECT year, 'strip_brackets' AS rule, CAST(sum(CASE WHEN s1 IS DISTINCT FROM s2 THEN 1 ELSE 0 END) AS BIGINT) AS turns, CAST(sum(CASE WHEN s1 IS DISTINCT FROM s2 THEN length(s1) - length(s2) ELSE 0 END) AS BIGINT) AS chars_removed FROM steps GROUP BY year
UNION ALL
SELECT year, 'blank_timestamp' AS rule, CAST(sum(CASE WHEN s2 IS DISTINCT FROM s3 THEN 1 ELSE 0 END) AS BIGINT) AS turns, CAST(sum(CASE WHEN s2 IS DISTINCT FROM s3 THEN length(s2) - length(s3) ELSE 0 END) AS BIGINT) AS chars_removed FROM steps GROUP BY year
UNION ALL
SELECT year, 'strip_leading_timestamp' AS rule, CAST(sum(CASE WHEN s3 IS DISTINCT FROM s4 THEN 1 ELSE 0 END) AS BIGINT) AS turns, CAST(sum(CASE WHEN s3 IS DISTINCT FROM s4 THEN length(s3) - length(s4) ELSE 0 END) AS BIGINT) AS chars_removed FROM steps GROUP BY year
UNION ALL
SELECT year, 'strip_trailing_timestamp' AS rule, CAST(sum(CASE WHEN s4 IS DISTINCT FROM s5 THEN 1 ELSE 0 END) AS BIGINT) AS turns, CAST(sum(CASE WHEN s4 IS DISTINCT FROM s5 THEN length(s4) - length(s5) ELSE 0 END) AS BIGINT) AS chars_removed FROM steps GROUP BY year
UNION ALL
SELECT year, 'strip_html_tags' AS rule, CAST(sum(CASE WHEN s5 IS DISTINCT FROM s6 THEN 1 ELSE 0 END) AS BIGINT) AS turns, CAST(sum(CASE WHEN s5 IS DISTINCT FROM s6 THEN length(s5) - length(s6) ELSE 0 END) AS BIGINT) AS chars_removed FROM steps GROUP BY year
UNION ALL
SELECT year, 'strip_html_entities' AS rule, CAST(sum(CASE WHEN s6 IS DISTINCT FROM s7 THEN 1 ELSE 0 END) AS BIGINT) AS turns, CAST(sum(CASE WHEN s6 IS DISTINCT FROM s7 THEN length(s6) - length(s7) ELSE 0 END) AS BIGINT) AS chars_removed FROM steps GROUP BY year
UNION ALL
SELECT year, 'normalize_whitespace' AS rule, CAST(sum(CASE WHEN s7 IS DISTINCT FROM s8 THEN 1 ELSE 0 END) AS BIGINT) AS turns, CAST(sum(CASE WHEN s7 IS DISTINCT FROM s8 THEN length(s7) - length(s8) ELSE 0 END) AS BIGINT) AS chars_removed FROM steps GROUP BY year
