-- Per delivery day: clearing records in the chosen files against rows the load stores.
WITH files AS (
  SELECT file_path,
         regexp_extract(file_path, '/(\d{8})/([^/]+)/([^/]+)$', 1) AS day,
         regexp_extract(file_path, '/(\d{8})/([^/]+)/([^/]+)$', 2) AS institution,
         CASE WHEN suffix(regexp_extract(file_path, '/(\d{8})/([^/]+)/([^/]+)$', 3), 'ACOMN') THEN 1
              WHEN suffix(regexp_extract(file_path, '/(\d{8})/([^/]+)/([^/]+)$', 3), 'ACOM') THEN 2 END AS pref
  FROM delivery_files
  WHERE size_bytes > 0 AND contains(file_path, 'IND')
    AND regexp_extract(file_path, '/(\d{8})/([^/]+)/([^/]+)$', 1) <> ''
),
chosen AS (
  SELECT file_path, day FROM files WHERE pref IS NOT NULL
  QUALIFY pref = min(pref) OVER (PARTITION BY day, institution)
),
lines AS (SELECT c.day, l.* FROM clearing_lines l JOIN chosen c ON l.file_path = c.file_path),
acc AS (SELECT day, regexp_replace(substring(line, 1, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(substring(line, 25, 6), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(substring(line, 32, 10), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(substring(line, 43, 19), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(substring(line, 63, 12), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(substring(line, 128, 15), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS id FROM lines WHERE length(line) IN (299, 500) AND TRY_CAST(regexp_replace(substring(line, 63, 12), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) IS NOT NULL AND TRY_CAST(regexp_replace(substring(line, 76, 12), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) IS NOT NULL AND TRY_CAST(regexp_replace(substring(line, 89, 12), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) IS NOT NULL AND length(regexp_replace(substring(line, 107, 6), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) >= 2),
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
