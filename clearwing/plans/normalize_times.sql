-- Settlement account dates and times as epoch milliseconds (UTC): impossible dates give null,
-- a missing time gives 0, a fraction of 1 to 3 digits counts as milliseconds.
SELECT file_path, line_no,
       CASE WHEN regexp_matches(regexp_replace(f[22], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^\d{4}-\d{2}-\d{2}')
            THEN epoch_ms(try_strptime(substring(regexp_replace(f[22], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 1, 10), '%Y-%m-%d')) END AS tfacctdt,
       CASE WHEN f[32] IS NULL OR regexp_replace(f[32], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' OR regexp_replace(f[32], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'null' THEN 0
            WHEN regexp_matches(regexp_replace(f[32], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,3})?$')
            THEN epoch_ms(try_strptime(substring(regexp_replace(f[32], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 1, 19), '%Y-%m-%d %H:%M:%S'))
                 + COALESCE(TRY_CAST(rpad(regexp_extract(regexp_replace(f[32], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.(\d{1,3})$', 1), 3, '0') AS BIGINT), 0) END AS tfdate
FROM (SELECT file_path, line_no, string_split(line, '衚') AS f FROM settlement_lines
      WHERE len(string_split(line, '衚')) >= 109)
