WITH lines AS (SELECT DISTINCT line_uid, source_file, text FROM dump_lines),
n AS (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY line_uid) AS line_no,
             count(*) OVER (PARTITION BY source_file) AS n_lines FROM lines)
SELECT line_uid, source_file, CAST(line_no AS BIGINT) AS line_no,
       replace(CASE WHEN line_no = n_lines THEN text ELSE regexp_replace(text, '\r\z', '') END, chr(13), chr(10)) AS text
FROM n
