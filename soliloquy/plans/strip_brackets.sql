SELECT line_uid, regexp_replace(text, '(\\[\[\]])|[\[\]]', '\1', 'g') AS text FROM (SELECT DISTINCT line_uid, text FROM dump_lines)
