-- Every clearing line of 299 or 500 characters whose plain money slices are numbers, decoded.
SELECT * EXCLUDE (line) FROM (
SELECT file_path, line_no, line, CASE WHEN length(line) = 500 THEN 'extended' ELSE 'short' END AS layout,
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

FROM clearing_lines WHERE length(line) IN (299, 500)
) WHERE amt_trans IS NOT NULL AND f95 IS NOT NULL AND amt_trans_fee IS NOT NULL
