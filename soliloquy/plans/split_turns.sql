WITH lines AS (SELECT DISTINCT line_uid, source_file, text FROM dump_lines),
files AS (
  SELECT source_file,
         replace(replace(string_agg(text, chr(10) ORDER BY line_uid), chr(13) || chr(10), chr(10)), chr(13), chr(10)) AS content
  FROM lines GROUP BY source_file),
parts AS (
  SELECT source_file, nullif(regexp_extract(split_part(source_file, '/', 1), '^v([0-9]{4})', 1), '') AS year, string_split(content, '-') AS p FROM files),
chunks AS (
  SELECT source_file, year, unnest(p) AS chunk, unnest(range(len(p))) AS chunk_no FROM parts )
SELECT source_file, CAST(chunk_no AS BIGINT) AS chunk_no, chunk FROM chunks
