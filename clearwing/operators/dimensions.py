"""Lookup dimensions: one row per key, so that joining them never multiplies facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearwing.functions.text import jtrim


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order`` (the later line wins)."""
    winner = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(order)).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{v}").alias(v) for v in values])


def label_list(code_labels: DataFrame, list_name: str, trim: bool = False) -> DataFrame:
    """``(code, label)`` of one code-label list, the greatest ``line_no`` winning per code.

    With ``trim`` both code and label are trimmed before choosing; otherwise codes are
    compared exactly as stored.
    """
    rows = code_labels.filter(F.col("list_name") == list_name)
    if trim:
        rows = rows.select(
            jtrim("code").alias("code"), jtrim("label").alias("label"), "line_no"
        )
    return latest_per_key(rows, ["code"], "line_no", ["label"])


def txn_code_dimension(txn_codes: DataFrame) -> DataFrame:
    """Transaction codes, one row per message triple, the greatest ``line_no`` winning."""
    return latest_per_key(
        txn_codes,
        ["message_type", "proc_prefix", "pos_cond_code"],
        "line_no",
        ["description", "tran_code", "multiplier"],
    )


def dedupe_dimension(code_labels: DataFrame, txn_codes: DataFrame) -> DataFrame:
    """Every lookup list reduced to one row per code, as ``(list_name, code, value)``."""
    labels = latest_per_key(code_labels, ["list_name", "code"], "line_no", ["label"]).select(
        "list_name", "code", F.col("label").alias("value")
    )
    codes = txn_code_dimension(txn_codes).select(
        F.lit("tran_code").alias("list_name"),
        F.concat_ws("_", "message_type", "proc_prefix", "pos_cond_code").alias("code"),
        F.concat_ws("|", "description", "tran_code", "multiplier").alias("value"),
    )
    return labels.unionByName(codes)


# DuckDB statement of the deduplicated lookup lists, over ``code_labels`` and ``txn_codes``.
DEDUPE_DIMENSION_SQL = """
SELECT list_name, code, arg_max(label, line_no) AS value FROM code_labels GROUP BY list_name, code
UNION ALL
SELECT 'tran_code', message_type || '_' || proc_prefix || '_' || pos_cond_code,
       arg_max(description || '|' || tran_code || '|' || multiplier, line_no)
FROM txn_codes GROUP BY message_type, proc_prefix, pos_cond_code
"""
