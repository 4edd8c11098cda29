-- Per delivery day: dispute records in the chosen files against rows the load stores.
WITH files AS (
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
  SELECT file_path, day FROM files WHERE pref IS NOT NULL
  QUALIFY pref = min(pref) OVER (PARTITION BY day, institution)
),
lines AS (SELECT c.day, l.* FROM dispute_lines l JOIN chosen c ON l.file_path = c.file_path),
acc AS (SELECT day, CASE WHEN octet_length(raw) = 545 THEN 'aerrn_' || regexp_replace(CAST(raw[1:3] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(CAST(raw[5:15] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(CAST(raw[29:34] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(CAST(raw[36:45] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(CAST(raw[47:65] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(CAST(raw[67:78] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(CAST(raw[356:370] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') ELSE 'aerr_' || regexp_replace(CAST(raw[1:3] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(CAST(raw[5:15] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(CAST(raw[29:34] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(CAST(raw[36:45] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(CAST(raw[47:65] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(CAST(raw[67:78] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS id FROM lines WHERE octet_length(raw) IN (354, 545) AND TRY_CAST(regexp_replace(CAST(raw[67:78] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) IS NOT NULL AND TRY_CAST(regexp_replace(CAST(raw[167:178] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) IS NOT NULL AND TRY_CAST(regexp_replace(CAST(raw[180:191] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) IS NOT NULL AND TRY_CAST(regexp_replace(CAST(raw[219:230] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) IS NOT NULL AND TRY_CAST(regexp_replace(CAST(raw[232:243] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) IS NOT NULL AND TRY_CAST(regexp_replace(CAST(raw[338:349] AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) IS NOT NULL),
per_day AS (
  SELECT d.day,
         (SELECT count(*) FROM lines x WHERE x.day = d.day) AS source_count,
         (SELECT count(*) FROM acc a WHERE a.day = d.day) AS accepted,
         (SELECT count(DISTINCT id) FROM acc a WHERE a.day = d.day) AS stored_count
  FROM (SELECT DISTINCT day FROM chosen) d
)
SELECT day, source_count, stored_count, source_count - accepted AS rejected_count,
       accepted - stored_count AS duplicate_count,
       CASE WHEN source_count = stored_count THEN 'success' ELSE 'fail' END AS status
FROM per_day
