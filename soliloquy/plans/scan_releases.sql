WITH r AS (SELECT source_file, release_tag FROM dump_releases ORDER BY list_rank LIMIT 3)
SELECT DISTINCT l.line_uid, r.release_tag, l.source_file, l.text FROM dump_lines l JOIN r USING (source_file)
