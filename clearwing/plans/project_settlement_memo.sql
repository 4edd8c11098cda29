-- The six memo-related settlement fields, trimmed; lines with fewer than 59 fields (trailing empties dropped) are left out.
SELECT file_path, line_no, regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS merchant, regexp_replace(f[12], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS bank, regexp_replace(f[17], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS card,
       regexp_replace(f[46], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS card_type, regexp_replace(f[58], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tfmemo, regexp_replace(f[59], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tfmemo1
FROM (SELECT file_path, line_no,
             CASE WHEN rtrim(line, '衚') = '' AND line <> '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(line, '衚'), '衚') END AS f
      FROM settlement_lines)
WHERE len(f) >= 59
