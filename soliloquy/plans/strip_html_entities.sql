SELECT line_uid, regexp_replace(text, '&(?:[\p{L}\p{N}_]+|#\p{Nd}+);', '', 'g') AS text FROM (SELECT DISTINCT line_uid, text FROM dump_lines)
