"""Settlement dump against clearing records: each transaction of one side is assigned at most one of the other.

Sides are compared in steps, each with weaker keys than the one before: all fields equal; then the same card,
trace and reference with another amount or fee; then, for dump lines without a reference, the same card and trace.
Rows that are equal in a step's keys are paired in their order, so a transaction that one side has
twice and the other once leaves one row over. What no step pairs is on one side only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clearwing.functions.money import AMOUNT_TYPE
from clearwing.operators.decode import decode_settlement
from clearwing.plans.clearing import load_clearing_rows
from clearwing.plans.settlement import is_missing, settlement_id
from clearwing.session import work_dir
from clearwing.sources.tables import Tables

SIDE = ["card", "trace", "reference", "amount", "fee", "day", "id"]
STEPS = [["card", "trace", "reference", "amount", "fee"], ["card", "trace", "reference"], ["card", "trace"]]


def clearing_side(stored: DataFrame) -> DataFrame:
    return stored.select(F.col("primary_acct_num").alias("card"), F.col("sys_trace_audit_num").alias("trace"),
                         F.col("retrivl_ref_num").alias("reference"), F.col("amt_trans").alias("amount"), F.col("alfee").alias("fee"), "day", "id")


def settlement_side(lines: DataFrame) -> DataFrame:
    """Settlement lines with 109 fields whose amount and fee are numbers or missing, which counts as 0.

    A line that one day's files repeat counts once.
    """
    def number(column: str):
        return F.when(is_missing(F.col(column)), F.lit(0)).otherwise(F.col(column).try_cast("decimal(38,6)")).try_cast(AMOUNT_TYPE)

    day = F.regexp_extract("file_path", r"/(\d{8})/", 1)
    rows = decode_settlement(lines.select(day.alias("file_path"), F.lit(0).alias("line_no"), "line").distinct()).accepted
    side = rows.select(F.trim("tfcardno").alias("card"), F.trim("fwdtracenum").alias("trace"), F.trim("fwdrefernum").alias("reference"),
                       number("tftxmony").alias("amount"), number("alfee").alias("fee"), F.col("file_path").alias("day"), settlement_id(rows).alias("id"))
    return side.filter("amount is not null and fee is not null")


def reconcile_sides(clearing: DataFrame, settlement: DataFrame) -> DataFrame:
    """One row for each pair and for each row that stayed alone: both sides' day, id, amount and fee, and a status.

    status is matched, amount_differs, fee_differs, amount_and_fee_differ, clearing_only or settlement_only.
    """
    work_dir(clearing.sparkSession)
    left, right = (side.select(F.struct(*SIDE).alias(name)) for side, name in ((clearing, "c"), (settlement, "s")))
    done = None
    for keys in STEPS:
        def numbered(side: DataFrame, name: str) -> DataFrame:
            key = {k: F.col(f"{name}.{k}") for k in keys}
            # A null key pairs with nothing in this step.
            if "reference" in keys:
                key["reference"] = F.nullif(key["reference"], F.lit(""))
            elif name == "s":
                key["trace"] = F.when(F.col("s.reference") == "", key["trace"])
            order = Window.partitionBy(*keys).orderBy(f"{name}.day", f"{name}.id", f"{name}.amount", f"{name}.fee")
            return side.select(name, *[c.alias(k) for k, c in key.items()]).withColumn("n", F.row_number().over(order))

        pairs = numbered(left, "c").join(numbered(right, "s"), [*keys, "n"], "full").select("c", "s").checkpoint()
        both = pairs.filter("c is not null and s is not null")
        done = both if done is None else done.unionByName(both)
        left, right = pairs.filter("s is null").select("c"), pairs.filter("c is null").select("s")
    out = done.unionByName(left.withColumn("s", F.lit(None).cast(right.schema["s"].dataType))).unionByName(
        right.withColumn("c", F.lit(None).cast(left.schema["c"].dataType)))
    amount, fee = F.col("c.amount") != F.col("s.amount"), F.col("c.fee") != F.col("s.fee")
    status = (F.when(F.col("s").isNull(), "clearing_only").when(F.col("c").isNull(), "settlement_only").when(amount & fee, "amount_and_fee_differ")
              .when(amount, "amount_differs").when(fee, "fee_differs").otherwise("matched"))
    return out.select(
        status.alias("status"), *[F.coalesce(f"c.{k}", f"s.{k}").alias(k) for k in ("card", "trace")],
        *[F.col(f"{side}.{k}").alias(f"{name}_{k}") for side, name in (("c", "clearing"), ("s", "settlement")) for k in ("day", "id", "amount", "fee")],
        (F.col("s.amount") - F.col("c.amount")).cast(AMOUNT_TYPE).alias("amount_difference"))


def clearing_settlement_reconcile(t: Tables) -> DataFrame:
    return reconcile_sides(clearing_side(load_clearing_rows(t)), settlement_side(t.acquiring_sett_lines))
