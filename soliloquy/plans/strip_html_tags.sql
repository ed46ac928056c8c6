SELECT line_uid, regexp_replace(text, '<[^>]+>', '', 'g') AS text FROM (SELECT DISTINCT line_uid, text FROM dump_lines)
