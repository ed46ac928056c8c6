SELECT line_uid, regexp_replace(text, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*\p{Nd}+[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*\p{Nd}{2}:[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*\z', '') AS text FROM (SELECT DISTINCT line_uid, text FROM dump_lines)
