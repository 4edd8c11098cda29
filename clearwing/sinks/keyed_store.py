"""Keyed, day-partitioned Parquet stores: upsert by id, overwrite only the touched day partitions.

A stored row is replaced when a newer batch brings the same (day, id); within a batch the
later file position wins. Merged partitions are staged under the shared work folder and
then swapped in with dynamic partition overwrite, so untouched days are never rewritten.
The store is single-writer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from clearwing.session import scratch_path

ROUTING_COLUMNS = ("month", "day")


def read_store(spark: SparkSession, target: str) -> DataFrame | None:
    """The stored table, or None when it does not exist yet."""
    try:
        df = spark.read.parquet(target)
    except AnalysisException:
        return None
    # Partition values such as days are text; undo the reader's guess that they are numbers.
    for c in ("month", "day", "batch", "wday"):
        if c in df.columns:
            df = df.withColumn(c, F.col(c).cast("string"))
    return df


def keep_latest(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (compared left to right) wins.

    Spark plans the rank-1 filter with a partial group limit before the shuffle, so each
    task ships at most one row per key: a key repeated across a third of all rows (a group
    of copied lines) never lands whole in one task. Unused columns are still pruned.
    """
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created in the same run (staging only)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def overwrite_partitions(df: DataFrame, target: str, partition_cols: Sequence[str] = ROUTING_COLUMNS) -> None:
    """Write ``df`` into ``target``, replacing only the partitions it holds."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(target)
    )


def upsert_keyed(
    spark: SparkSession,
    new_rows: DataFrame,
    target: str,
    key: Sequence[str] = ("day", "id"),
    order: Sequence[str] = ("src_file", "src_line"),
    partition_cols: Sequence[str] = ROUTING_COLUMNS,
    newer_wins: bool = True,
    scope_col: str = "day",
) -> list[str]:
    """Merge ``new_rows`` into the store at ``target`` and return the touched days.

    The target is created when absent. For each touched day the stored rows and the new
    batch are merged, the new batch winning per key (or, with ``newer_wins=False``, the
    greatest ``order`` winning whatever the batch, which makes replays idempotent), and only
    those day partitions are overwritten. ``scope_col`` names the partition column whose
    touched values decide which stored partitions are read and replaced.
    """
    latest = keep_latest(new_rows, key, order)
    if read_store(spark, target) is None:
        overwrite_partitions(latest, target, partition_cols)
        return sorted(r[0] for r in spark.read.schema(new_rows.schema).parquet(target).select(scope_col).distinct().collect())
    # The batch is computed once: what follows reads its rows from the staging folder.
    staging = scratch_path(spark, "upsert-staging")
    latest.write.partitionBy(*partition_cols).parquet(f"{staging}/new")
    fresh = spark.read.schema(new_rows.schema).parquet(f"{staging}/new")
    days = sorted(r[0] for r in fresh.select(scope_col).distinct().collect())
    old = read_store(spark, target).filter(F.col(scope_col).isin(days))
    if not old.isEmpty():
        merged = old.withColumn("_batch", F.lit(0)).unionByName(fresh.select(*old.columns).withColumn("_batch", F.lit(1)))
        ranking = ["_batch", *order] if newer_wins else [*order, "_batch"]
        keep_latest(merged, key, ranking).drop("_batch").write.partitionBy(*partition_cols).parquet(f"{staging}/merged")
        fresh = spark.read.schema(new_rows.schema).parquet(f"{staging}/merged")
    if days:
        overwrite_partitions(fresh, target, partition_cols)
    delete_path(spark, staging)
    return days


def export_bulk_ndjson(stored: DataFrame, path: str, index_prefix: str, id_col: str = "id",
                       routing: Sequence[str] = ROUTING_COLUMNS, exclude: Sequence[str] = ()) -> None:
    """Bulk-load export: an action line naming index and id, then the body without id and routing fields.

    The index is ``<prefix>_<yyyyMM>`` and the type is the day, as the search cluster expects.
    """
    body_cols = [c for c in stored.columns if c not in {id_col, *routing, *exclude}]
    action = F.to_json(
        F.struct(
            F.struct(
                F.concat(F.lit(f"{index_prefix}_"), F.col("month")).alias("_index"),
                F.col("day").alias("_type"),
                F.col(id_col).alias("_id"),
            ).alias("index")
        )
    )
    body = F.to_json(F.struct(*[F.col(c) for c in body_cols]))
    stored.select(F.concat_ws("\n", action, body).alias("value")).write.mode("overwrite").text(path)
