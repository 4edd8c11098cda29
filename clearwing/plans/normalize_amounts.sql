-- Money slices of every clearing line of an accepted width; non-numeric plain text flags invalid.
SELECT file_path, line_no,
       CAST(TRY_CAST(regexp_replace(substring(line, 63, 12), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) * 0.01 AS DECIMAL(15,2)) AS amt_trans,
       CAST(TRY_CAST(regexp_replace(substring(line, 76, 12), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) * 0.01 AS DECIMAL(15,2)) AS f95,
       CAST(TRY_CAST(regexp_replace(substring(line, 89, 12), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) * 0.01 AS DECIMAL(15,2)) AS amt_trans_fee,
       CAST(COALESCE(TRY_CAST(NULLIF(regexp_replace(substring(line, 193, 12), '[^0-9]', '', 'g'), '') AS DECIMAL(38,0)), 0) * 0.01 AS DECIMAL(15,2)) AS recycle_fee,
       CAST(COALESCE(TRY_CAST(NULLIF(regexp_replace(substring(line, 206, 12), '[^0-9]', '', 'g'), '') AS DECIMAL(38,0)), 0) * 0.01 AS DECIMAL(15,2)) AS pay_fee,
       CAST(COALESCE(TRY_CAST(NULLIF(regexp_replace(substring(line, 219, 12), '[^0-9]', '', 'g'), '') AS DECIMAL(38,0)), 0) * 0.01 AS DECIMAL(15,2)) AS transfer_sett_fee,
       CAST(COALESCE(TRY_CAST(NULLIF(regexp_replace(substring(line, 273, 12), '[^0-9]', '', 'g'), '') AS DECIMAL(38,0)), 0) * 0.01 AS DECIMAL(15,2)) AS installment_pay_fee,
       (CAST(TRY_CAST(regexp_replace(substring(line, 63, 12), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) * 0.01 AS DECIMAL(15,2)) IS NULL OR CAST(TRY_CAST(regexp_replace(substring(line, 76, 12), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) * 0.01 AS DECIMAL(15,2)) IS NULL OR CAST(TRY_CAST(regexp_replace(substring(line, 89, 12), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) * 0.01 AS DECIMAL(15,2)) IS NULL) AS invalid
FROM clearing_lines WHERE length(line) IN (299, 500)
