WITH lines AS (SELECT DISTINCT line_uid, source_file, text FROM dump_lines),
files AS (
  SELECT source_file,
         replace(replace(string_agg(text, chr(10) ORDER BY line_uid), chr(13) || chr(10), chr(10)), chr(13), chr(10)) AS content
  FROM lines GROUP BY source_file),
parts AS (
  SELECT source_file, nullif(regexp_extract(split_part(source_file, '/', 1), '^v([0-9]{4})', 1), '') AS year, string_split(content, '-') AS p FROM files),
chunks AS (
  SELECT source_file, year, unnest(p) AS chunk, unnest(range(len(p))) AS chunk_no FROM parts WHERE year IS NOT NULL)
SELECT c.year, CAST(max(l.n) AS BIGINT) AS lines, CAST(count(*) AS BIGINT) AS chunks,
  CAST(sum(CASE WHEN regexp_matches(t, '[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]') THEN 1 ELSE 0 END) AS BIGINT) AS turns,
  CAST(sum(CASE WHEN regexp_matches(t, '[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]') AND w >= 100 THEN 1 ELSE 0 END) AS BIGINT) AS monologues,
  CAST(coalesce(sum(CASE WHEN regexp_matches(t, '[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]') AND w >= 100 THEN w END), 0) AS BIGINT) AS words
FROM (SELECT *, CAST(len(regexp_extract_all(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(t, '\A\[(.*)\](\n?)\z', '\1\2'), '(\\[\[\]])|[\[\]]', '\1', 'g'), '\A[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*\p{Nd}{1,2}:\p{Nd}{2}(?::\p{Nd}{2})?(?:[.,]\p{Nd}+)?[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*\z', ''), '\A[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*\p{Nd}{2},[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*\p{Nd}{3}[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ''), '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*\p{Nd}+[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*\p{Nd}{2}:[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*\z', ''), '<[^>]+>', '', 'g'), '&(?:[\p{L}\p{N}_]+|#\p{Nd}+);', '', 'g'), '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g')), '[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+')) AS BIGINT) AS w FROM (SELECT *, regexp_replace(chunk, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS t FROM chunks)) c
JOIN (SELECT source_file, count(*) AS n FROM lines GROUP BY source_file) l USING (source_file)
GROUP BY c.year
