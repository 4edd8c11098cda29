-- Clearing rows the daily load stores over every delivery day: one row per (day, id).
-- Chosen files: per (day, institution) folder, non-empty files whose path holds IND and whose
-- name ends ACOMN, else those ending ACOM. Accepted lines: 299 or 500 characters, numeric plain
-- money, processing code of 2+ characters. Later (file_path, line_no) wins per (day, id).
WITH files AS (
  SELECT file_path, size_bytes,
         regexp_extract(file_path, '/(\d{8})/([^/]+)/([^/]+)$', 1) AS day,
         regexp_extract(file_path, '/(\d{8})/([^/]+)/([^/]+)$', 2) AS institution,
         regexp_extract(file_path, '/(\d{8})/([^/]+)/([^/]+)$', 3) AS fname
  FROM delivery_files
),
cand AS (
  SELECT file_path, day, institution,
         CASE WHEN suffix(fname, 'ACOMN') THEN 1 WHEN suffix(fname, 'ACOM') THEN 2 END AS pref
  FROM files
  WHERE size_bytes > 0 AND contains(file_path, 'IND') AND day <> ''
),
chosen AS (
  SELECT file_path, day, institution FROM cand WHERE pref IS NOT NULL
  QUALIFY pref = min(pref) OVER (PARTITION BY day, institution)
),
decoded AS (
  SELECT c.day, c.institution, l.file_path, l.line_no, l.line,
         regexp_replace(substring(line, 1, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(substring(line, 25, 6), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(substring(line, 32, 10), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(substring(line, 43, 19), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(substring(line, 63, 12), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(substring(line, 128, 15), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS id,
    regexp_replace(substring(line, 1, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS acq_inst_id_code,
    regexp_replace(substring(line, 13, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS fwd_inst_id_code,
    regexp_replace(substring(line, 25, 6), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS sys_trace_audit_num,
    regexp_replace(substring(line, 32, 10), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS transmsn_date_time,
    regexp_replace(substring(line, 43, 19), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS primary_acct_num,
    CAST(TRY_CAST(regexp_replace(substring(line, 63, 12), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) * 0.01 AS DECIMAL(15,2)) AS amt_trans,
    CAST(TRY_CAST(regexp_replace(substring(line, 76, 12), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) * 0.01 AS DECIMAL(15,2)) AS f95,
    CAST(TRY_CAST(regexp_replace(substring(line, 89, 12), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) * 0.01 AS DECIMAL(15,2)) AS amt_trans_fee,
    regexp_replace(substring(line, 102, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS message_type,
    regexp_replace(substring(line, 107, 6), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS processing_code,
    regexp_replace(substring(line, 114, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS mchnt_type,
    regexp_replace(substring(line, 119, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS card_accptr_termnl_id,
    regexp_replace(substring(line, 128, 15), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS card_accptr_id,
    regexp_replace(substring(line, 144, 12), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS retrivl_ref_num,
    regexp_replace(substring(line, 157, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS pos_cond_code,
    regexp_replace(substring(line, 160, 6), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS authr_id_resp,
    regexp_replace(substring(line, 167, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS rcvg_inst_id_code,
    regexp_replace(substring(line, 179, 6), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f90_2,
    regexp_replace(substring(line, 186, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS resp_code,
    regexp_replace(substring(line, 189, 3), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS pos_entry_mode_code,
    CAST(COALESCE(TRY_CAST(NULLIF(regexp_replace(substring(line, 193, 12), '[^0-9]', '', 'g'), '') AS DECIMAL(38,0)), 0) * 0.01 AS DECIMAL(15,2)) AS recycle_fee,
    CAST(COALESCE(TRY_CAST(NULLIF(regexp_replace(substring(line, 206, 12), '[^0-9]', '', 'g'), '') AS DECIMAL(38,0)), 0) * 0.01 AS DECIMAL(15,2)) AS pay_fee,
    CAST(COALESCE(TRY_CAST(NULLIF(regexp_replace(substring(line, 219, 12), '[^0-9]', '', 'g'), '') AS DECIMAL(38,0)), 0) * 0.01 AS DECIMAL(15,2)) AS transfer_sett_fee,
    regexp_replace(substring(line, 232, 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS single_double_trans_marks,
    regexp_replace(substring(line, 234, 3), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS card_seq_id,
    regexp_replace(substring(line, 238, 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f60_2_2,
    regexp_replace(substring(line, 240, 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f60_2_3,
    regexp_replace(substring(line, 242, 10), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f90_3,
    regexp_replace(substring(line, 253, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS card_institution_code,
    regexp_replace(substring(line, 265, 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trans_area_code,
    regexp_replace(substring(line, 267, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f60_2_5,
    regexp_replace(substring(line, 270, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f60_2_8,
    CAST(COALESCE(TRY_CAST(NULLIF(regexp_replace(substring(line, 273, 12), '[^0-9]', '', 'g'), '') AS DECIMAL(38,0)), 0) * 0.01 AS DECIMAL(15,2)) AS installment_pay_fee,
    regexp_replace(substring(line, 286, 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS authorization_flag,
    regexp_replace(substring(line, 287, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS special_billing_type,
    regexp_replace(substring(line, 289, 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS special_billing_level,
    regexp_replace(substring(line, 290, 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trans_start_way,
    regexp_replace(substring(line, 291, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS account_sett_type,
    regexp_replace(substring(line, 293, 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS not_price_mername,
    regexp_replace(substring(line, 294, 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS card_account_level,
    regexp_replace(substring(line, 295, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS card_products,
    regexp_replace(substring(line, 297, 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS standard_card,
    CASE WHEN length(line) = 500 THEN regexp_replace(substring(line, 301, 19), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') ELSE '' END AS input_cardno,
    CASE WHEN length(line) = 500 THEN regexp_replace(substring(line, 321, 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') ELSE '' END AS installment_pay_times,
    CASE WHEN length(line) = 500 THEN regexp_replace(substring(line, 324, 40), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') ELSE '' END AS order_num,
    CASE WHEN length(line) = 500 THEN regexp_replace(substring(line, 365, 4), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') ELSE '' END AS pay_way,
    CASE WHEN length(line) = 500 THEN regexp_replace(substring(line, 456, 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') ELSE '' END AS account_level,
    CASE WHEN length(line) = 500 THEN regexp_replace(substring(line, 458, 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') ELSE '' END AS counter_check

  FROM clearing_lines l JOIN chosen c ON l.file_path = c.file_path
  WHERE length(l.line) IN (299, 500)
),
accepted AS (
  SELECT * FROM decoded
  WHERE amt_trans IS NOT NULL AND f95 IS NOT NULL AND amt_trans_fee IS NOT NULL
    AND length(processing_code) >= 2
),
codes AS (
  SELECT message_type, proc_prefix, pos_cond_code, description, tran_code, multiplier
  FROM txn_codes
  QUALIFY row_number() OVER (PARTITION BY message_type, proc_prefix, pos_cond_code ORDER BY line_no DESC) = 1
),
fee_files AS (
  SELECT file_path, day, institution FROM files WHERE size_bytes > 0 AND suffix(fname, 'ALFEE')
),
fees AS (
  SELECT f.day, f.institution, regexp_replace(substring(line, 42, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(substring(line, 117, 6), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(substring(line, 124, 10), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(substring(line, 135, 19), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(substring(line, 294, 12), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(substring(line, 265, 15), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS id,
         CAST(COALESCE(TRY_CAST(NULLIF(regexp_replace(substring(line, 320, 12), '[^0-9]', '', 'g'), '') AS DECIMAL(38,0)), 0) * 0.01 AS DECIMAL(15,2)) AS alfee,
         l.file_path, l.line_no
  FROM fee_lines l JOIN fee_files f ON l.file_path = f.file_path
  WHERE length(l.line) >= 331
),
folder_fees AS (
  SELECT day, institution, id, alfee FROM fees
  QUALIFY row_number() OVER (PARTITION BY day, institution, id ORDER BY file_path DESC, line_no DESC) = 1
),
enriched AS (
  SELECT a.*,
         CASE WHEN k.tran_code IS NULL THEN CAST(0 AS DECIMAL(15,2))
              ELSE CAST(a.amt_trans * CAST(trim(k.multiplier) AS INTEGER) AS DECIMAL(15,2)) END AS signed_amt,
         COALESCE(k.description, '') AS tran_code_desc,
         COALESCE(k.tran_code, '') AS tran_code_,
         k.tran_code IS NOT NULL AS tran_code_matched,
         COALESCE(ff.alfee, CAST(0 AS DECIMAL(15,2))) AS alfee,
         a.institution || '_' || regexp_extract(a.file_path, '[^/]+$', 0) AS data_source
  FROM accepted a
  LEFT JOIN codes k ON a.message_type = k.message_type AND substring(a.processing_code, 1, 2) = k.proc_prefix
                   AND a.pos_cond_code = k.pos_cond_code
  LEFT JOIN folder_fees ff ON a.day = ff.day AND a.institution = ff.institution AND a.id = ff.id
  QUALIFY row_number() OVER (PARTITION BY a.day, a.id ORDER BY a.file_path DESC, a.line_no DESC) = 1
)
SELECT day,
       institution,
       id,
       acq_inst_id_code,
       fwd_inst_id_code,
       sys_trace_audit_num,
       transmsn_date_time,
       primary_acct_num,
       signed_amt AS amt_trans,
       f95,
       amt_trans_fee,
       message_type,
       processing_code,
       mchnt_type,
       card_accptr_termnl_id,
       card_accptr_id,
       retrivl_ref_num,
       pos_cond_code,
       authr_id_resp,
       rcvg_inst_id_code,
       f90_2,
       resp_code,
       pos_entry_mode_code,
       recycle_fee,
       pay_fee,
       transfer_sett_fee,
       single_double_trans_marks,
       card_seq_id,
       f60_2_2,
       f60_2_3,
       f90_3,
       card_institution_code,
       trans_area_code,
       f60_2_5,
       f60_2_8,
       installment_pay_fee,
       authorization_flag,
       special_billing_type,
       special_billing_level,
       trans_start_way,
       account_sett_type,
       not_price_mername,
       card_account_level,
       card_products,
       standard_card,
       input_cardno,
       installment_pay_times,
       order_num,
       pay_way,
       account_level,
       counter_check,
       data_source,
       alfee,
       tran_code_desc,
       tran_code_ AS tran_code,
       tran_code_matched
FROM enriched
