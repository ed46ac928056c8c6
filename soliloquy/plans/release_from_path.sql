WITH p AS (SELECT source_file FROM dump_lines UNION SELECT source_file FROM dump_releases),
n AS (SELECT source_file,
        CASE WHEN strpos(source_file, '/') > 0
             THEN split_part(source_file, '/', -3) || '-' || regexp_replace(split_part(source_file, '/', -1), '\.gz$', '')
             ELSE regexp_replace(source_file, '\.gz$', '') END AS dump_name FROM p)
SELECT source_file, dump_name,
       CASE WHEN substr(dump_name, 1, 1) = 'v' AND regexp_matches(substr(dump_name, 2, 4), '^[0-9]{4}$') THEN substr(dump_name, 2, 4) END AS year
FROM n
