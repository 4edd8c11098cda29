"""Keyed upserts into the day-partitioned clearing store, and sums over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwing.functions.money import AMOUNT_TYPE
from clearwing.plans.clearing import clearing_records
from clearwing.sinks.keyed_store import overwrite_partitions, upsert_keyed
from clearwing.sources import delivery as D
from clearwing.sources.tables import Tables


def delivery_days(t: Tables) -> list[str]:
    """Delivery days that have a chosen clearing journal (a short list of partition names)."""
    days = D.chosen_files(t.delivery_files, "clearing").select("day").distinct().collect()
    return sorted(r[0] for r in days)


def store_day_summary(stored: DataFrame) -> DataFrame:
    """Per day: stored rows and the signed amount total."""
    return stored.groupBy("day").agg(F.count(F.lit(1)).alias("rows"),
                                     F.sum("amt_trans").cast(AMOUNT_TYPE).alias("amt_trans_total"))


def reload_day(spark: SparkSession, base_dir: str, store: str, day: str) -> list[str]:
    """Load one day again as a newer batch: its ids replace stored rows, other days stay untouched."""
    return upsert_keyed(spark, clearing_records(Tables(spark, base_dir), day).accepted, store)
