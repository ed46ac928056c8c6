WITH f AS (SELECT DISTINCT source_file, nullif(regexp_extract(split_part(source_file, '/', 1), '^v([0-9]{4})', 1), '') AS y FROM dump_lines),
v AS (SELECT source_file, CASE WHEN y IS NULL THEN 'bad_name' WHEN count(*) OVER (PARTITION BY y) > 1 THEN 'duplicate_year' END AS reason FROM f),
per_line AS (
  SELECT l.source_file, v.reason, l.line_uid, count(*) AS copies, max(octet_length(encode(l.text))) AS size
  FROM dump_lines l JOIN v USING (source_file) WHERE v.reason IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT source_file, reason, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS lines, sum(size)::BIGINT AS bytes
FROM per_line GROUP BY 1, 2
