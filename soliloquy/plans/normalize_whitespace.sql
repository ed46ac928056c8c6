SELECT line_uid, trim(regexp_replace(text, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g')) AS text FROM (SELECT DISTINCT line_uid, text FROM dump_lines)
