-- Identities from settlement memos by merchant rule: tokens split like Java (trailing empties dropped),
-- a failed guard gives an empty name, a rule whose token or value is absent rejects the row,
-- and names must have 1 to 4 characters without the company word.
WITH memos AS (
  SELECT file_path, line_no, regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS merchant, regexp_replace(f[12], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS bank, regexp_replace(f[17], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS card,
         regexp_replace(f[46], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS card_type, regexp_replace(f[58], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tfmemo, regexp_replace(f[59], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tfmemo1
  FROM (SELECT file_path, line_no,
               CASE WHEN rtrim(line, '衚') = '' AND line <> '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(line, '衚'), '衚') END AS f
        FROM settlement_lines)
  WHERE len(f) >= 59 AND regexp_replace(f[59], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
),
ruled AS (
  SELECT file_path, line_no, '020052' AS rule, bank, card, card_type,
         (len(t) >= 17) AS guard, (t[8] IS NULL OR t[7] IS NULL OR t[17] IS NULL) AS broken,
         regexp_replace(coalesce(t[8], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name_v, regexp_replace(coalesce(t[7], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS lic_v, regexp_replace(coalesce(t[17], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS phone_v
  FROM (SELECT *, (CASE WHEN rtrim(tfmemo1, '^') = '' AND tfmemo1 <> '' THEN []::VARCHAR[] ELSE string_split(rtrim(tfmemo1, '^'), '^') END) AS t FROM memos WHERE merchant = '020052')
  UNION ALL
  SELECT file_path, line_no, '020148' AS rule, bank, card, card_type,
         (len(t) >= 12) AS guard, (t[4] IS NULL OR t[6] IS NULL) AS broken,
         regexp_replace(coalesce(t[4], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name_v, regexp_replace(coalesce(t[6], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS lic_v, regexp_replace(coalesce(NULL, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS phone_v
  FROM (SELECT *, (CASE WHEN rtrim(tfmemo, '^') = '' AND tfmemo <> '' THEN []::VARCHAR[] ELSE string_split(rtrim(tfmemo, '^'), '^') END) AS t FROM memos WHERE merchant = '020148')
  UNION ALL
  SELECT file_path, line_no, '000505' AS rule, bank, card, card_type,
         (len(t) >= 7) AS guard, (string_split(rtrim(t[4], ':'), ':')[2] IS NULL OR string_split(rtrim(t[3], ':'), ':')[2] IS NULL) AS broken,
         regexp_replace(coalesce(string_split(rtrim(t[4], ':'), ':')[2], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name_v, regexp_replace(coalesce(string_split(rtrim(t[3], ':'), ':')[2], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS lic_v, regexp_replace(coalesce(NULL, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS phone_v
  FROM (SELECT *, (CASE WHEN rtrim(tfmemo1, '+') = '' AND tfmemo1 <> '' THEN []::VARCHAR[] ELSE string_split(rtrim(tfmemo1, '+'), '+') END) AS t FROM memos WHERE merchant = '000505')
  UNION ALL
  SELECT file_path, line_no, '020058' AS rule, bank, card, card_type,
         (len(t) >= 4) AS guard, (t[4] IS NULL OR t[5] IS NULL) AS broken,
         regexp_replace(coalesce(t[4], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name_v, regexp_replace(coalesce(t[5], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS lic_v, regexp_replace(coalesce(NULL, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS phone_v
  FROM (SELECT *, (CASE WHEN rtrim(tfmemo1, '^') = '' AND tfmemo1 <> '' THEN []::VARCHAR[] ELSE string_split(rtrim(tfmemo1, '^'), '^') END) AS t FROM memos WHERE merchant = '020058')
  UNION ALL
  SELECT file_path, line_no, '020060' AS rule, bank, card, card_type,
         (len(t) >= 3 AND position(':' IN coalesce(t[2], '')) > 0) AS guard, (string_split(rtrim(t[2], ':'), ':')[2] IS NULL) AS broken,
         regexp_replace(coalesce(string_split(rtrim(t[2], ':'), ':')[2], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name_v, regexp_replace(coalesce(NULL, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS lic_v, regexp_replace(coalesce(NULL, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS phone_v
  FROM (SELECT *, (CASE WHEN rtrim(tfmemo1, '^') = '' AND tfmemo1 <> '' THEN []::VARCHAR[] ELSE string_split(rtrim(tfmemo1, '^'), '^') END) AS t FROM memos WHERE merchant = '020060')
  UNION ALL
  SELECT file_path, line_no, '020068' AS rule, bank, card, card_type,
         (len(t) >= 3) AS guard, (t[2] IS NULL) AS broken,
         regexp_replace(coalesce(t[2], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name_v, regexp_replace(coalesce(NULL, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS lic_v, regexp_replace(coalesce(NULL, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS phone_v
  FROM (SELECT *, (CASE WHEN rtrim(tfmemo1, '^') = '' AND tfmemo1 <> '' THEN []::VARCHAR[] ELSE string_split(rtrim(tfmemo1, '^'), '^') END) AS t FROM memos WHERE merchant = '020068')
  UNION ALL
  SELECT file_path, line_no, '020137' AS rule, bank, card, card_type,
         (position(':' IN tfmemo) > 0) AS guard, (t[2] IS NULL) AS broken,
         regexp_replace(coalesce(t[2], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name_v, regexp_replace(coalesce(NULL, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS lic_v, regexp_replace(coalesce(NULL, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS phone_v
  FROM (SELECT *, (CASE WHEN rtrim(tfmemo, ':') = '' AND tfmemo <> '' THEN []::VARCHAR[] ELSE string_split(rtrim(tfmemo, ':'), ':') END) AS t FROM memos WHERE merchant = '020137')
  UNION ALL
  SELECT file_path, line_no, '020255' AS rule, bank, card, card_type,
         (len(t) >= 8) AS guard, (t[2] IS NULL OR t[4] IS NULL) AS broken,
         regexp_replace(coalesce(t[2], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name_v, regexp_replace(coalesce(t[4], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS lic_v, regexp_replace(coalesce(NULL, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS phone_v
  FROM (SELECT *, (CASE WHEN rtrim(tfmemo, '^') = '' AND tfmemo <> '' THEN []::VARCHAR[] ELSE string_split(rtrim(tfmemo, '^'), '^') END) AS t FROM memos WHERE merchant = '020255')
),
kept AS (
  SELECT file_path, line_no, rule, bank, card, card_type,
         CASE WHEN guard THEN name_v ELSE '' END AS name,
         CASE WHEN guard THEN lic_v ELSE '' END AS license,
         CASE WHEN guard THEN phone_v ELSE '' END AS phone
  FROM ruled WHERE NOT (guard AND broken)
)
SELECT * FROM kept WHERE length(name) BETWEEN 1 AND 4 AND NOT contains(name, '公司')
