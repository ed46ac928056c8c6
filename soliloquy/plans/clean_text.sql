SELECT line_uid, trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(text, '\A\[(.*)\](\n?)\z', '\1\2'), '(\\[\[\]])|[\[\]]', '\1', 'g'), '\A[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*\p{Nd}{1,2}:\p{Nd}{2}(?::\p{Nd}{2})?(?:[.,]\p{Nd}+)?[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*\z', ''), '\A[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*\p{Nd}{2},[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*\p{Nd}{3}[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ''), '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*\p{Nd}+[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*\p{Nd}{2}:[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*\z', ''), '<[^>]+>', '', 'g'), '&(?:[\p{L}\p{N}_]+|#\p{Nd}+);', '', 'g'), '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g')) AS text FROM (SELECT DISTINCT line_uid, text FROM dump_lines)
