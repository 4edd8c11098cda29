"""Delivery audit: records in the chosen journal files against rows the loads stored, per day.

Each journal is read and decoded once: one aggregate by day counts its records (an unterminated
last line counts too), the rejected ones, and the distinct ids, of which the load stores one row each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwing.plans.clearing import clearing_records
from clearwing.plans.disputes import dispute_records
from clearwing.sources import delivery as D
from clearwing.sources.delivery import DELIVERY_FOLDERS_CTE
from clearwing.sources.tables import Tables


def count_file_lines(t: Tables, kinds=("clearing", "dispute")) -> DataFrame:
    """Per chosen file: kind, path, day, institution and its record count."""
    parts = []
    for kind in kinds:
        files = D.chosen_files(t.delivery_files, kind)
        lines = t.clearing_lines if kind == "clearing" else t.dispute_lines
        counts = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("records"))
        parts.append(
            files.join(counts, "file_path", "left").select(
                F.lit(kind).alias("kind"), "file_path", "day", "institution",
                F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def file_listing(t: Tables, check_time: dt.datetime | None = None) -> DataFrame:
    """The audit's file list: path, record count, delivery day and check time."""
    checked = check_time or dt.datetime.now(dt.timezone.utc)
    return count_file_lines(t).withColumn("check_time", F.lit(checked.strftime("%Y-%m-%d %H:%M:%S")))


def missing_folders(t: Tables, kind: str) -> DataFrame:
    """Folders that delivered neither journal layout of a kind."""
    sel = D.select_delivery_files(t.delivery_files, kinds=(kind,))
    return sel.filter(F.col("status") == "missing").select("kind", "day", "institution")


def day_counts(t: Tables, kind: str) -> DataFrame:
    """Per day with a record in a chosen file: all records, rejected ones and distinct ids, which the load stores."""
    made = clearing_records(t) if kind == "clearing" else dispute_records(t)
    return made.tagged.groupBy("day").agg(
        F.count("*").alias("source_count"), F.count("_reason").alias("rejected_count"),
        F.countDistinct(F.when(F.col("_reason").isNull(), F.col("id"))).alias("stored_count"))


def audit_delivery(t: Tables, kind: str) -> DataFrame:
    """Per delivery day with a chosen file: source, stored, rejected and duplicate counts, and status."""
    days = D.chosen_files(t.delivery_files, kind).select("day").distinct()
    out = days.join(day_counts(t, kind), "day", "left").fillna(0)
    src, sto, rej = F.col("source_count"), F.col("stored_count"), F.col("rejected_count")
    return out.select("day", "source_count", "stored_count", "rejected_count", (src - rej - sto).alias("duplicate_count"),
                      F.when(src == sto, F.lit("success")).otherwise(F.lit("fail")).alias("status"))


def append_audit_log(audit: DataFrame, log_path: str, kind: str, check_time: dt.datetime | None = None) -> None:
    """Append the day rows of one audit run to a log table."""
    checked = check_time or dt.datetime.now(dt.timezone.utc)
    audit.withColumn("kind", F.lit(kind)).withColumn("check_time", F.lit(checked.strftime("%Y-%m-%d %H:%M:%S"))) \
        .write.mode("append").parquet(log_path)


def reconcile(t: Tables) -> DataFrame:
    """Per (kind, day) on either side: source records against stored rows; ``success`` when equal."""
    out = day_counts(t, "clearing").withColumn("kind", F.lit("clearing")).unionByName(
        day_counts(t, "dispute").withColumn("kind", F.lit("dispute")))
    # Days whose chosen files hold no record at all count too.
    files = D.select_delivery_files(t.delivery_files).filter("status = 'chosen'").select("kind", "day").distinct()
    out = files.join(out, ["kind", "day"], "left").fillna(0)
    return out.select("kind", "day", "source_count", "stored_count",
                      F.when(F.col("source_count") == F.col("stored_count"), F.lit("success")).otherwise(F.lit("fail")).alias("status"))


def run_audit(spark: SparkSession, base_dir: str, log_path: str, kind: str = "clearing",
              check_time: dt.datetime | None = None) -> DataFrame:
    """Audit one journal kind and append its day rows to the log table."""
    audit = audit_delivery(Tables(spark, base_dir), kind)
    append_audit_log(audit, log_path, kind, check_time)
    return spark.read.parquet(log_path)


# DuckDB statement of the per-file record counts, over the delivered tables.
COUNT_FILE_LINES_SQL = "WITH " + DELIVERY_FOLDERS_CTE + r"""
SELECT c.kind, c.file_path, c.day, c.institution,
       COALESCE(CASE WHEN c.kind = 'clearing' THEN cl.n ELSE dl.n END, 0) AS records
FROM chosen c
LEFT JOIN (SELECT file_path, count(*) AS n FROM clearing_lines GROUP BY file_path) cl ON c.file_path = cl.file_path
LEFT JOIN (SELECT file_path, count(*) AS n FROM dispute_lines GROUP BY file_path) dl ON c.file_path = dl.file_path
"""
