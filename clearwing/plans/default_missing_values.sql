-- Settlement numbers defaulted to 0 and remark fields to "0" when "" or the text null.
SELECT file_path, line_no,
       CASE WHEN (f[13] IS NULL OR f[13] = '' OR f[13] = 'null') THEN 0.0 ELSE TRY_CAST(f[13] AS DOUBLE) END AS tftxmony,
       CASE WHEN (f[14] IS NULL OR f[14] = '' OR f[14] = 'null') THEN 0.0 ELSE TRY_CAST(f[14] AS DOUBLE) END AS tfcharge,
       CASE WHEN (f[15] IS NULL OR f[15] = '' OR f[15] = 'null') THEN 0.0 ELSE TRY_CAST(f[15] AS DOUBLE) END AS tfrlmony,
       CASE WHEN (f[24] IS NULL OR f[24] = '' OR f[24] = 'null') THEN 0.0 ELSE TRY_CAST(f[24] AS DOUBLE) END AS tfcovrat,
       CASE WHEN (f[26] IS NULL OR f[26] = '' OR f[26] = 'null') THEN 0.0 ELSE TRY_CAST(f[26] AS DOUBLE) END AS tfacmony,
       CASE WHEN (f[43] IS NULL OR f[43] = '' OR f[43] = 'null') THEN 0.0 ELSE TRY_CAST(f[43] AS DOUBLE) END AS hs_comm,
       CASE WHEN (f[44] IS NULL OR f[44] = '' OR f[44] = 'null') THEN 0.0 ELSE TRY_CAST(f[44] AS DOUBLE) END AS hs_comm1,
       CASE WHEN (f[52] IS NULL OR f[52] = '' OR f[52] = 'null') THEN 0.0 ELSE TRY_CAST(f[52] AS DOUBLE) END AS should_arrive_mony,
       CASE WHEN (f[55] IS NULL OR f[55] = '' OR f[55] = 'null') THEN 0.0 ELSE TRY_CAST(f[55] AS DOUBLE) END AS huabo_mony,
       CASE WHEN (f[57] IS NULL OR f[57] = '' OR f[57] = 'null') THEN 0.0 ELSE TRY_CAST(f[57] AS DOUBLE) END AS tftxfee,
       CASE WHEN (f[60] IS NULL OR f[60] = '' OR f[60] = 'null') THEN 0.0 ELSE TRY_CAST(f[60] AS DOUBLE) END AS tfrate,
       CASE WHEN (f[62] IS NULL OR f[62] = '' OR f[62] = 'null') THEN 0.0 ELSE TRY_CAST(f[62] AS DOUBLE) END AS tfdebitfee,
       CASE WHEN (f[72] IS NULL OR f[72] = '' OR f[72] = 'null') THEN 0.0 ELSE TRY_CAST(f[72] AS DOUBLE) END AS bank_getfee,
       CASE WHEN (f[74] IS NULL OR f[74] = '' OR f[74] = 'null') THEN 0.0 ELSE TRY_CAST(f[74] AS DOUBLE) END AS yl_getfee,
       CASE WHEN (f[75] IS NULL OR f[75] = '' OR f[75] = 'null') THEN 0.0 ELSE TRY_CAST(f[75] AS DOUBLE) END AS ybs_getfee,
       CASE WHEN (f[104] IS NULL OR f[104] = '' OR f[104] = 'null') THEN 0.0 ELSE TRY_CAST(f[104] AS DOUBLE) END AS tfiac,
       CASE WHEN (f[71] IS NULL OR f[71] = '' OR f[71] = 'null') THEN '0' ELSE f[71] END AS bank_getfee_remark,
       CASE WHEN (f[73] IS NULL OR f[73] = '' OR f[73] = 'null') THEN '0' ELSE f[73] END AS yl_getfee_remark,
       ((NOT (f[13] IS NULL OR f[13] = '' OR f[13] = 'null') AND TRY_CAST(f[13] AS DOUBLE) IS NULL) OR (NOT (f[14] IS NULL OR f[14] = '' OR f[14] = 'null') AND TRY_CAST(f[14] AS DOUBLE) IS NULL) OR (NOT (f[15] IS NULL OR f[15] = '' OR f[15] = 'null') AND TRY_CAST(f[15] AS DOUBLE) IS NULL) OR (NOT (f[24] IS NULL OR f[24] = '' OR f[24] = 'null') AND TRY_CAST(f[24] AS DOUBLE) IS NULL) OR (NOT (f[26] IS NULL OR f[26] = '' OR f[26] = 'null') AND TRY_CAST(f[26] AS DOUBLE) IS NULL) OR (NOT (f[43] IS NULL OR f[43] = '' OR f[43] = 'null') AND TRY_CAST(f[43] AS DOUBLE) IS NULL) OR (NOT (f[44] IS NULL OR f[44] = '' OR f[44] = 'null') AND TRY_CAST(f[44] AS DOUBLE) IS NULL) OR (NOT (f[52] IS NULL OR f[52] = '' OR f[52] = 'null') AND TRY_CAST(f[52] AS DOUBLE) IS NULL) OR (NOT (f[55] IS NULL OR f[55] = '' OR f[55] = 'null') AND TRY_CAST(f[55] AS DOUBLE) IS NULL) OR (NOT (f[57] IS NULL OR f[57] = '' OR f[57] = 'null') AND TRY_CAST(f[57] AS DOUBLE) IS NULL) OR (NOT (f[60] IS NULL OR f[60] = '' OR f[60] = 'null') AND TRY_CAST(f[60] AS DOUBLE) IS NULL) OR (NOT (f[62] IS NULL OR f[62] = '' OR f[62] = 'null') AND TRY_CAST(f[62] AS DOUBLE) IS NULL) OR (NOT (f[72] IS NULL OR f[72] = '' OR f[72] = 'null') AND TRY_CAST(f[72] AS DOUBLE) IS NULL) OR (NOT (f[74] IS NULL OR f[74] = '' OR f[74] = 'null') AND TRY_CAST(f[74] AS DOUBLE) IS NULL) OR (NOT (f[75] IS NULL OR f[75] = '' OR f[75] = 'null') AND TRY_CAST(f[75] AS DOUBLE) IS NULL) OR (NOT (f[104] IS NULL OR f[104] = '' OR f[104] = 'null') AND TRY_CAST(f[104] AS DOUBLE) IS NULL)) AS invalid
FROM (SELECT file_path, line_no, string_split(line, '衚') AS f FROM settlement_lines
      WHERE len(string_split(line, '衚')) >= 109)
