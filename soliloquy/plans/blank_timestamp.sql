SELECT line_uid, regexp_replace(text, '\A[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*\p{Nd}{1,2}:\p{Nd}{2}(?::\p{Nd}{2})?(?:[.,]\p{Nd}+)?[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*\z', '') AS text FROM (SELECT DISTINCT line_uid, text FROM dump_lines)
