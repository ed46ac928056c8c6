WITH f AS (SELECT DISTINCT source_file, nullif(regexp_extract(split_part(source_file, '/', 1), '^v([0-9]{4})', 1), '') AS y FROM dump_lines),
v AS (SELECT source_file, CASE WHEN y IS NULL THEN 'bad_name' WHEN count(*) OVER (PARTITION BY y) > 1 THEN 'duplicate_year' END AS reason FROM f)
SELECT DISTINCT l.line_uid, l.source_file, v.reason, l.text FROM dump_lines l JOIN v USING (source_file) WHERE v.reason IS NOT NULL
