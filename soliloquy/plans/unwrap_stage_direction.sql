SELECT line_uid, regexp_replace(text, '\A\[(.*)\](\n?)\z', '\1\2') AS text FROM (SELECT DISTINCT line_uid, text FROM dump_lines)
