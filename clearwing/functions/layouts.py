"""Record layouts of the card-payment feeds, as data.

Offsets are zero-based and half-open: ``(start, end)`` covers characters (or,
for dispute records, bytes) ``start`` up to but not including ``end``.
``kind`` is one of ``text`` (trimmed slice), ``plain`` (signed number in minor
units) or ``digits`` (every non-digit dropped, then minor units).
``layout`` is ``both`` or ``extended``; extended fields are ``""`` in short records.
"""

from __future__ import annotations

# Clearing journal: UTF-8, 299 (short) or 500 (extended) characters per record.
CLEARING_SHORT_WIDTH = 299
CLEARING_EXTENDED_WIDTH = 500

# (name, start, end, kind, layout) for every decoded clearing field, in output order.
CLEARING_FIELDS = [
    ("acq_inst_id_code", 0, 11, "text", "both"),
    ("fwd_inst_id_code", 12, 23, "text", "both"),
    ("sys_trace_audit_num", 24, 30, "text", "both"),
    ("transmsn_date_time", 31, 41, "text", "both"),
    ("primary_acct_num", 42, 61, "text", "both"),
    ("amt_trans", 62, 74, "plain", "both"),
    ("f95", 75, 87, "plain", "both"),
    ("amt_trans_fee", 88, 100, "plain", "both"),
    ("message_type", 101, 105, "text", "both"),
    ("processing_code", 106, 112, "text", "both"),
    ("mchnt_type", 113, 117, "text", "both"),
    ("card_accptr_termnl_id", 118, 126, "text", "both"),
    ("card_accptr_id", 127, 142, "text", "both"),
    ("retrivl_ref_num", 143, 155, "text", "both"),
    ("pos_cond_code", 156, 158, "text", "both"),
    ("authr_id_resp", 159, 165, "text", "both"),
    ("rcvg_inst_id_code", 166, 177, "text", "both"),
    ("f90_2", 178, 184, "text", "both"),
    ("resp_code", 185, 187, "text", "both"),
    ("pos_entry_mode_code", 188, 191, "text", "both"),
    ("recycle_fee", 192, 204, "digits", "both"),
    ("pay_fee", 205, 217, "digits", "both"),
    ("transfer_sett_fee", 218, 230, "digits", "both"),
    ("single_double_trans_marks", 231, 232, "text", "both"),
    ("card_seq_id", 233, 236, "text", "both"),
    ("f60_2_2", 237, 238, "text", "both"),
    ("f60_2_3", 239, 240, "text", "both"),
    ("f90_3", 241, 251, "text", "both"),
    ("card_institution_code", 252, 263, "text", "both"),
    ("trans_area_code", 264, 265, "text", "both"),
    ("f60_2_5", 266, 268, "text", "both"),
    ("f60_2_8", 269, 271, "text", "both"),
    ("installment_pay_fee", 272, 284, "digits", "both"),
    ("authorization_flag", 285, 286, "text", "both"),
    ("special_billing_type", 286, 288, "text", "both"),
    ("special_billing_level", 288, 289, "text", "both"),
    ("trans_start_way", 289, 290, "text", "both"),
    ("account_sett_type", 290, 292, "text", "both"),
    ("not_price_mername", 292, 293, "text", "both"),
    ("card_account_level", 293, 294, "text", "both"),
    ("card_products", 294, 296, "text", "both"),
    ("standard_card", 296, 297, "text", "both"),
    ("input_cardno", 300, 319, "text", "extended"),
    ("installment_pay_times", 320, 322, "text", "extended"),
    ("order_num", 323, 363, "text", "extended"),
    ("pay_way", 364, 368, "text", "extended"),
    ("account_level", 455, 456, "text", "extended"),
    ("counter_check", 457, 458, "text", "extended"),
]

# Parts of the clearing record id, joined with "_" (raw amount keeps its leading zeros).
CLEARING_ID_PARTS = [
    ("acq_inst_id_code", 0, 11),
    ("sys_trace_audit_num", 24, 30),
    ("transmsn_date_time", 31, 41),
    ("primary_acct_num", 42, 61),
    ("raw_amount", 62, 74),
    ("card_accptr_id", 127, 142),
]

# Brand-fee side file: UTF-8, at least 331 characters per record.
FEE_MIN_WIDTH = 331
# Parts of the brand-fee record id, in id order, and the digits-only fee slice.
FEE_ID_PARTS = [
    ("acq_inst_id_code", 41, 52),
    ("sys_trace_audit_num", 116, 122),
    ("transmsn_date_time", 123, 133),
    ("primary_acct_num", 134, 153),
    ("raw_amount", 293, 305),
    ("card_accptr_id", 264, 279),
]
FEE_AMOUNT_SLICE = (319, 331)

# Dispute journal: GBK bytes, 354 (short) or 545 (extended) bytes per record.
DISPUTE_SHORT_WIDTH = 354
DISPUTE_EXTENDED_WIDTH = 545

# (name, start, end, kind, layout) for every decoded dispute field; offsets in bytes.
DISPUTE_FIELDS = [
    ("right_err_flag", 0, 3, "text", "both"),
    ("acq_inst_id_code", 4, 15, "text", "both"),
    ("fwd_inst_id_code", 16, 27, "text", "both"),
    ("sys_trace_audit_num", 28, 34, "text", "both"),
    ("transmsn_date_time", 35, 45, "text", "both"),
    ("primary_acct_num", 46, 65, "text", "both"),
    ("amt_trans", 66, 78, "plain", "both"),
    ("message_type", 79, 83, "text", "both"),
    ("processing_code", 84, 90, "text", "both"),
    ("mchnt_type", 91, 95, "text", "both"),
    ("card_accptr_termnl_id", 96, 104, "text", "both"),
    ("retrivl_ref_num", 105, 117, "text", "both"),
    ("pos_cond_code", 118, 120, "text", "both"),
    ("authr_id_resp", 121, 127, "text", "both"),
    ("rcvg_inst_id_code", 128, 139, "text", "both"),
    ("bank_code", 140, 151, "text", "both"),
    ("f90_2", 152, 158, "text", "both"),
    ("resp_code", 159, 161, "text", "both"),
    ("pos_entry_mode_code", 162, 165, "text", "both"),
    ("recycle_fee", 166, 178, "plain", "both"),
    ("pay_fee", 179, 191, "plain", "both"),
    ("installment_pay_fee", 192, 204, "digits", "both"),
    ("amt_trans_fee", 205, 217, "digits", "both"),
    ("receive_fee", 218, 230, "plain", "both"),
    ("cost_fee", 231, 243, "plain", "both"),
    ("error_cause", 244, 248, "text", "both"),
    ("rcvg_inst_id_code2", 249, 260, "text", "both"),
    ("output_cardno", 261, 280, "text", "both"),
    ("rcvg_inst_id_code3", 281, 292, "text", "both"),
    ("input_cardno", 293, 312, "text", "both"),
    ("f90_3", 313, 323, "text", "both"),
    ("card_seq_id", 324, 327, "text", "both"),
    ("f60_2_2", 328, 329, "text", "both"),
    ("f60_2_3", 330, 331, "text", "both"),
    ("date_settlmt", 332, 336, "text", "both"),
    ("amt_trans2", 337, 349, "plain", "both"),
    ("trans_area_code", 350, 351, "text", "both"),
    ("f60_2_8", 352, 354, "text", "both"),
    ("card_accptr_id", 355, 370, "text", "extended"),
    ("send_sett_institution", 371, 382, "text", "extended"),
    ("rcvg_sett_institution", 383, 394, "text", "extended"),
    ("into_sett_institution", 395, 406, "text", "extended"),
    ("f60_2_5", 407, 409, "text", "extended"),
    ("card_accptr_name_loc", 410, 450, "text", "extended"),
    ("special_billing_type", 451, 453, "text", "extended"),
    ("special_billing_level", 454, 455, "text", "extended"),
    ("tac_flag", 456, 464, "text", "extended"),
    ("card_mark_info", 465, 489, "text", "extended"),
    ("err_original_code", 490, 493, "text", "extended"),
    ("trans_start_way", 494, 495, "text", "extended"),
    ("account_sett_type", 496, 498, "text", "extended"),
]

# Settlement dump: 109 fields separated by U+885A, text not trimmed.
SETTLEMENT_SEPARATOR = "衚"
SETTLEMENT_FIELD_COUNT = 109

# Output name of each settlement field position, in position order (0..108).
SETTLEMENT_FIELDS = [
    "tftxcode", "tftermid", "tfteacct", "tfinvno", "tfbnussn", "tfbnossn", "tfodcode", "tfcustno",
    "tfintype", "tfmccode", "tftmccode", "tfbncode", "tftxmony", "tfcharge", "tfrlmony", "tftxfnco",
    "tfcardno", "tfmainat", "tfreqtno", "tfbackno", "tfsdtype", "tfacctdt", "tfauthco", "tfcovrat",
    "tfcurren", "tfacmony", "tftermno", "tflocstu", "tfbankstu", "tfmerstu", "tfbfcode", "tfdate",
    "tftxdeta", "tftranno", "tfacqinsid", "tffwdinsid", "tfrcvinsid", "sett_flag", "mer_name",
    "mer_type", "mer_comm", "tran_code", "hs_comm", "hs_comm1", "remark", "card_type", "cr_qs_no",
    "cr_in_date", "cr_date", "cr_reason", "should_arrive_date", "should_arrive_mony", "sett_type",
    "huabo_date", "huabo_mony", "moveout_date_n", "tftxfee", "tfmemo", "tfmemo1", "tfrate",
    "tfperdata", "tfdebitfee", "tfmccode2", "tfextmccode2", "sett_level", "sett_bank", "fee_type",
    "sett_date", "money_come", "allocate_flag", "bank_getfee_remark", "bank_getfee",
    "yl_getfee_remark", "yl_getfee", "ybs_getfee", "installment", "tfmemo_2bank", "tfmercdt",
    "ylagentid", "ylsendid", "ylrcvsid", "txchannel", "tfic_tc", "tfic_info", "tfcdtype",
    "pinblock_flag", "fwdtracenum", "fwdrefernum", "transpoints", "txfwdcode", "mertxcode",
    "ptr_from", "tfsettstu", "tfdistcode", "f_60_3_1", "f_60_3_2", "f_60_3_5", "f_60_3_8",
    "mer_price", "f_60_3_9", "f_60_3_10", "card_type_flag", "f22", "tfiac", "alfee", "requetssn",
    "yunshanfu_flag", "yunshanfu_method", "data_from",
]

# Settlement fields typed as double, defaulting to 0 when missing.
SETTLEMENT_DOUBLE_FIELDS = [
    "tftxmony", "tfcharge", "tfrlmony", "tfcovrat", "tfacmony", "hs_comm", "hs_comm1",
    "should_arrive_mony", "huabo_mony", "tftxfee", "tfrate", "tfdebitfee", "bank_getfee",
    "yl_getfee", "ybs_getfee", "tfiac",
]
# Settlement text fields defaulting to "0" when missing.
SETTLEMENT_ZERO_TEXT_FIELDS = ["bank_getfee_remark", "yl_getfee_remark"]
# Settlement fields masked (C1) and raw fields encrypted (C2).
SETTLEMENT_MASKED_FIELDS = ["tfcardno", "tfmainat", "tftranno"]
SETTLEMENT_ENCRYPTED_FIELDS = {
    "encrypt_payer_card_no": "tfcardno",
    "tfmemo": "tfmemo",
    "tfmemo1": "tfmemo1",
    "tfmemo_2bank": "tfmemo_2bank",
}

# Memo projection: settlement positions read for identity extraction.
MEMO_PROJECTION = {
    "merchant": 9,
    "bank": 11,
    "card": 16,
    "card_type": 45,
    "tfmemo": 57,
    "tfmemo1": 58,
}
MEMO_MIN_FIELDS = 59

