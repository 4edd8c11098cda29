-- Undecodable journal lines per family, file, reason and length.
SELECT family, file_path, reason, CAST(length AS INTEGER) AS length, count(*) AS lines, min(line_no) AS first_line_no
FROM (
  SELECT 'clearing' AS family, file_path, line_no, length(line) AS length,
         CASE WHEN length(line) NOT IN (299, 500) THEN 'bad_length'
              WHEN NOT (TRY_CAST(regexp_replace(substring(line, 63, 12), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) IS NOT NULL AND TRY_CAST(regexp_replace(substring(line, 76, 12), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) IS NOT NULL AND TRY_CAST(regexp_replace(substring(line, 89, 12), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) IS NOT NULL) THEN 'bad_amount' END AS reason
  FROM clearing_lines
  UNION ALL
  SELECT 'dispute', file_path, line_no, octet_length(raw),
         CASE WHEN octet_length(raw) NOT IN (354, 545) THEN 'bad_length'
              WHEN NOT (TRY_CAST(regexp_replace(CAST(raw[67:78] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) IS NOT NULL AND TRY_CAST(regexp_replace(CAST(raw[167:178] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) IS NOT NULL AND TRY_CAST(regexp_replace(CAST(raw[180:191] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) IS NOT NULL AND TRY_CAST(regexp_replace(CAST(raw[219:230] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) IS NOT NULL AND TRY_CAST(regexp_replace(CAST(raw[232:243] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) IS NOT NULL AND TRY_CAST(regexp_replace(CAST(raw[338:349] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) IS NOT NULL) THEN 'bad_amount' END
  FROM dispute_lines
) WHERE reason IS NOT NULL
GROUP BY 1, 2, 3, 4
