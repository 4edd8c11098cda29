-- Each stored dispute linked to the clearing record it disputes (same acquirer, trace, time and card,
-- clearing day not after the dispute day; latest day, then greatest id).
WITH store AS (
__STORE__
),
dfiles AS (
  SELECT file_path,
         regexp_extract(file_path, '/(\d{8})/([^/]+)/([^/]+)$', 1) AS day,
         regexp_extract(file_path, '/(\d{8})/([^/]+)/([^/]+)$', 2) AS institution,
         CASE WHEN suffix(regexp_extract(file_path, '/(\d{8})/([^/]+)/([^/]+)$', 3), 'AERRN') THEN 1
              WHEN suffix(regexp_extract(file_path, '/(\d{8})/([^/]+)/([^/]+)$', 3), 'AERR') THEN 2 END AS pref
  FROM delivery_files
  WHERE size_bytes > 0 AND contains(file_path, 'IND')
    AND regexp_extract(file_path, '/(\d{8})/([^/]+)/([^/]+)$', 1) <> ''
),
chosen AS (
  SELECT file_path, day FROM dfiles WHERE pref IS NOT NULL
  QUALIFY pref = min(pref) OVER (PARTITION BY day, institution)
),
disputes AS (
  SELECT c.day, l.file_path, l.line_no,
         CASE WHEN octet_length(raw) = 545 THEN 'aerrn_' || regexp_replace(CAST(raw[1:3] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(CAST(raw[5:15] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(CAST(raw[29:34] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(CAST(raw[36:45] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(CAST(raw[47:65] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(CAST(raw[67:78] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(CAST(raw[356:370] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
              ELSE 'aerr_' || regexp_replace(CAST(raw[1:3] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(CAST(raw[5:15] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(CAST(raw[29:34] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(CAST(raw[36:45] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(CAST(raw[47:65] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(CAST(raw[67:78] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS id,
         regexp_replace(CAST(raw[5:15] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS acq, regexp_replace(CAST(raw[29:34] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trace, regexp_replace(CAST(raw[36:45] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tm, regexp_replace(CAST(raw[47:65] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS card,
         CAST(TRY_CAST(regexp_replace(CAST(raw[67:78] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) * 0.01 AS DECIMAL(15,2)) AS amt
  FROM dispute_lines l JOIN chosen c ON l.file_path = c.file_path
  WHERE octet_length(raw) IN (354, 545) AND TRY_CAST(regexp_replace(CAST(raw[67:78] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) IS NOT NULL AND TRY_CAST(regexp_replace(CAST(raw[167:178] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) IS NOT NULL AND TRY_CAST(regexp_replace(CAST(raw[180:191] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) IS NOT NULL AND TRY_CAST(regexp_replace(CAST(raw[219:230] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) IS NOT NULL AND TRY_CAST(regexp_replace(CAST(raw[232:243] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) IS NOT NULL AND TRY_CAST(regexp_replace(CAST(raw[338:349] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.day, id ORDER BY l.file_path DESC, l.line_no DESC) = 1
),
pairs AS (
  SELECT d.day, d.id, s.day AS c_day, s.id AS c_id, s.amt_trans AS c_amt, d.amt
  FROM disputes d JOIN store s
    ON s.acq_inst_id_code = d.acq AND s.sys_trace_audit_num = d.trace AND s.transmsn_date_time = d.tm
   AND s.primary_acct_num = d.card AND s.day <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.day, d.id ORDER BY s.day DESC, s.id DESC) = 1
)
SELECT d.day, d.id, p.c_id IS NOT NULL AS matched, p.c_day AS clearing_day, p.c_id AS clearing_id,
       CASE WHEN p.c_amt IS NOT NULL AND p.c_amt <> 0 THEN CAST(d.amt / abs(p.c_amt) AS DOUBLE) END AS amount_ratio
FROM disputes d LEFT JOIN pairs p ON d.day = p.day AND d.id = p.id
