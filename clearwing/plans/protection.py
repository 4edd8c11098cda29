"""Copies of stored journals for others to work with: card numbers encrypted wherever they occur.

Equal cards have equal ciphertexts, in columns as in record ids, so the copies join with each other as the
originals do. The key travels as data and shows in no plan or log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearwing.functions.protect import encrypt_compat, mask_account, with_cipher_key
from clearwing.sinks.day_store import DayStore

CARD_COLUMNS = ["primary_acct_num", "input_cardno", "output_cardno"]
# Parts of a record id before the card; dispute ids begin with their layout's name and the error flag.
BEFORE_CARD = ["acq_inst_id_code", "sys_trace_audit_num", "transmsn_date_time"]


def protected_id(rows: DataFrame, ciphertext: Column) -> Column:
    """The record id with ``ciphertext`` in place of the card number."""
    parts = [F.col(c) for c in BEFORE_CARD]
    if "right_err_flag" in rows.columns:
        parts = [F.substring_index("id", "_", 1), F.col("right_err_flag"), *parts]
    before = F.concat_ws("_", *parts, F.lit(""))
    after = F.substring("id", F.length(before) + F.length("primary_acct_num") + 1, F.length("id"))
    return F.concat(before, ciphertext, after)


def protected_journal(rows: DataFrame, key: str) -> DataFrame:
    """Stored journal rows with all card columns and the id encrypted, and the masked card in ``masked_card``."""
    keyed = with_cipher_key(rows, key)
    sealed = {c: encrypt_compat(F.col(c), F.col("cipher_key")) for c in CARD_COLUMNS if c in rows.columns}
    changed = {**sealed, "id": protected_id(rows, sealed["primary_acct_num"])}
    return keyed.select(*[changed.get(c, F.col(c)).alias(c) for c in rows.columns], mask_account(F.col("primary_acct_num")).alias("masked_card"))


def store_protected(rows: DataFrame, copy: DayStore, key: str) -> list[str]:
    """Write the protected copy of stored journal rows by day, and return the days."""
    safe = protected_journal(rows, key)
    version = copy.write(safe)
    days = sorted(r[0] for r in copy.written(version, safe.schema).select("day").distinct().collect())
    copy.publish(version, days, safe.schema)
    return days
