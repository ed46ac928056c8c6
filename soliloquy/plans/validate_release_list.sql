WITH f AS (SELECT source_file, count(DISTINCT line_uid) AS lines FROM dump_lines GROUP BY source_file),
r AS (SELECT release_tag, list_rank, source_file, year AS listed_year FROM dump_releases),
a AS (SELECT r.release_tag, r.list_rank, coalesce(r.source_file, f.source_file) AS source_file, r.listed_year, coalesce(f.lines, 0) AS lines
      FROM r FULL OUTER JOIN f ON r.source_file = f.source_file),
y AS (SELECT *, nullif(regexp_extract(split_part(source_file, '/', 1), '^v([0-9]{4})', 1), '') AS year_from_name FROM a),
fy AS (SELECT source_file, nullif(regexp_extract(split_part(source_file, '/', 1), '^v([0-9]{4})', 1), '') AS yy FROM f)
SELECT release_tag, list_rank, source_file, year_from_name, CAST(lines AS BIGINT) AS lines,
  CASE WHEN release_tag IS NULL THEN 'unlisted' WHEN year_from_name IS NULL THEN 'bad_name' WHEN lines = 0 THEN 'missing'
       WHEN listed_year IS DISTINCT FROM year_from_name THEN 'year_mismatch'
       WHEN EXISTS (SELECT 1 FROM fy WHERE fy.yy = y.year_from_name AND fy.source_file <> y.source_file) THEN 'duplicate_year'
       ELSE 'ok' END AS status
FROM y
