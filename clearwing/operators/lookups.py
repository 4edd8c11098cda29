"""Left lookups that enrich facts without ever multiplying them: every dimension is unique on its key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearwing.functions.money import AMOUNT_TYPE
from clearwing.functions.text import jtrim
from clearwing.operators.dimensions import label_list, latest_per_key, txn_code_dimension


def join_txn_code(clearing: DataFrame, txn_codes: DataFrame, amount_col: str = "amt_trans",
                  signed_col: str = "amt_trans") -> DataFrame:
    """Attach ``tran_code_desc``, ``tran_code`` and ``tran_code_matched``; sign the amount by the code's factor.

    The key is (message type, first two characters of the processing code, POS condition),
    compared with the stored code table as is. An unknown code zeroes the amount and leaves
    the labels empty; ``tran_code_matched`` makes that loss visible.
    """
    codes = (
        txn_code_dimension(txn_codes).select(
            F.col("message_type").alias("_mt"),
            F.col("proc_prefix").alias("_pp"),
            F.col("pos_cond_code").alias("_pc"),
            F.col("description").alias("_desc"),
            F.col("tran_code").alias("_code"),
            jtrim("multiplier").try_cast("int").alias("_mult"),
            F.lit(True).alias("_hit"),
        )
    )
    joined = clearing.join(
        codes,
        (clearing["message_type"] == codes["_mt"])
        & (F.substring(clearing["processing_code"], 1, 2) == codes["_pp"])
        & (clearing["pos_cond_code"] == codes["_pc"]),
        "left",
    )
    matched = F.coalesce(F.col("_hit"), F.lit(False))
    signed = F.when(matched, (F.col(amount_col) * F.col("_mult")).cast(AMOUNT_TYPE)).otherwise(
        F.lit(0).cast(AMOUNT_TYPE)
    )
    return (
        joined.withColumn(signed_col, signed)
        .withColumn("tran_code_desc", F.coalesce(F.col("_desc"), F.lit("")))
        .withColumn("tran_code", F.coalesce(F.col("_code"), F.lit("")))
        .withColumn("tran_code_matched", matched)
        .drop("_mt", "_pp", "_pc", "_desc", "_code", "_mult", "_hit")
    )


def latest_fee_per_folder(fees: DataFrame, folder_cols) -> DataFrame:
    """One fee per (folder, id): the greatest (file_path, line_no) among the folder's fee files wins."""
    return fees.groupBy(*folder_cols, "id").agg(
        F.max_by("alfee", F.struct("file_path", "line_no")).alias("_fee")
    )


def join_brand_fee(clearing: DataFrame, folder_fees: DataFrame, folder_cols) -> DataFrame:
    """Attach ``alfee`` by (folder, id); 0 on a miss or when the folder has no fee file.

    Fees grow with the facts, so this is a shuffle join on the folder and id.
    """
    joined = clearing.join(folder_fees, [*folder_cols, "id"], "left")
    return joined.withColumn("alfee", F.coalesce(F.col("_fee"), F.lit(0).cast(AMOUNT_TYPE))).drop("_fee")


def join_label(df: DataFrame, code_col: str, labels: DataFrame, out_col: str, fallback_to_code: bool) -> DataFrame:
    """Left-join a ``(code, label)`` list on ``code_col``; a miss gives the code itself or ``""``."""
    dim = labels.select(F.col("code").alias("_lc"), F.col("label").alias("_ll"))
    joined = df.join(dim, df[code_col] == dim["_lc"], "left")
    fallback = F.col(code_col) if fallback_to_code else F.lit("")
    return joined.withColumn(out_col, F.coalesce(F.col("_ll"), fallback)).drop("_lc", "_ll")


def bank_directory(code_labels: DataFrame) -> DataFrame:
    """Bank code to bank name, codes and names as stored, the later line winning."""
    return label_list(code_labels, "bank_directory", trim=False)


def settlement_dimension(settle_dims: DataFrame, dim_name: str, value_col: str) -> DataFrame:
    """``(code, value)`` of one settlement lookup snapshot; copies of a code collapse to one row."""
    rows = settle_dims.filter(F.col("dim_name") == dim_name).select("code", F.col(value_col).alias("value"))
    return latest_per_key(rows.withColumn("_o", F.lit(0)), ["code"], "_o", ["value"])
