"""Daily loads of both journals into stores whose days are replaced whole, with what an audit needs to know.

One load reads the journal once: the lines of the chosen files are set aside, and everything else comes from
them. It leaves five tables in one folder, each published by day: the stored rows (``clearing`` or
``dispute``), and with the endings ``_rejected``, ``_files``, ``_missing`` and ``_audit`` the rejected lines, the
chosen files with their record counts, the folders that delivered neither journal layout, and one row of counts for each day.
The stored rows are published last, so a day counts as loaded when all its tables are there.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwing.operators.lookups import join_txn_code
from clearwing.plans.clearing import clearing_rows
from clearwing.plans.disputes import dispute_rows
from clearwing.session import scratch_path
from clearwing.sinks.day_store import DayStore, with_month
from clearwing.sinks.keyed_store import delete_path, export_bulk_ndjson
from clearwing.sources import delivery as D
from clearwing.sources.tables import Tables

# Names of the stored rows' bulk export, as the search cluster knows them.
INDEX_PREFIX = {"clearing": "acom", "dispute": "aerr"}
BOOKKEEPING = ["src_file", "src_line", "src_amount"]


def delivery_days(t: Tables, kind: str) -> list[str]:
    """All days on which somebody delivered anything, a short list of folder names."""
    return sorted(r[0] for r in D.select_delivery_files(t.delivery_files, kinds=(kind,)).select("day").distinct().collect())


def load_days(t: Tables, kind: str, stores: str, days: Iterable[str] | None = None, check_time: dt.datetime | None = None,
              export: str | None = None) -> list[str]:
    """Load delivery days of one journal into the tables under ``stores``, replacing these days; all days by default.

    A day loaded again holds what its files hold now: records that were withdrawn disappear, from the stored
    rows as from the rejected ones. With ``export`` the stored rows are also written there for bulk indexing,
    in a new folder named after their version. Returns the days.
    """
    spark, lines = t.spark, t.clearing_lines if kind == "clearing" else t.dispute_lines
    if days is None:
        days = delivery_days(t, kind)
    else:
        # This condition reaches the scan, which skips parts of the journal that hold other days.
        days, only = list(days), F.lit(False)
        for day in days:
            only |= F.col("file_path").contains(f"/{day}/")
        lines = lines.filter(only)
    if not days:
        return days
    folders = D.select_delivery_files(t.delivery_files, kinds=(kind,)).filter(F.col("day").isin(days))
    chosen = folders.filter("status = 'chosen'").select("file_path", "day", "institution")
    aside = scratch_path(spark, f"{kind}-lines")
    lines.join(chosen, "file_path").write.parquet(aside)
    lines = spark.read.parquet(aside).withColumn("day", F.col("day").cast("string"))

    made = clearing_rows(t, lines, days) if kind == "clearing" else dispute_rows(lines)
    stored = DayStore(spark, f"{stores}/{kind}")
    version = stored.write(made.accepted)
    rejected = with_month(made.rejected.withColumn("day", D.path_day(F.col("file_path"))))
    checked = F.lit((check_time or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%d %H:%M:%S")).alias("check_time")
    counts = lines.groupBy("file_path").agg(F.count("*").alias("records"))
    files = chosen.join(counts, "file_path", "left").select("file_path", "day", "institution", F.coalesce("records", F.lit(0)).alias("records"), checked)
    tables = {"rejected": rejected, "files": with_month(files), "missing": with_month(folders.filter("status = 'missing'").select("day", "institution"))}
    written = {}
    for name, rows in tables.items():
        store = DayStore(spark, f"{stores}/{kind}_{name}")
        written[name] = store.written(store.replace(rows, days), rows.schema)
    audit = day_counts(written["files"], stored.written(version, made.accepted.schema), written["rejected"]).select("*", checked)
    DayStore(spark, f"{stores}/{kind}_audit").replace(with_month(audit), days)
    if export:
        export_bulk_ndjson(stored.written(version, made.accepted.schema), f"{export}/{version}", INDEX_PREFIX[kind], exclude=BOOKKEEPING)
    stored.publish(version, days, made.accepted.schema)
    delete_path(spark, aside)
    return days


def day_counts(files: DataFrame, stored: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per day with a chosen file: its records, stored and rejected ones, repeated ids, and whether all records are stored."""
    source = files.groupBy("day").agg(F.sum("records").cast("bigint").alias("source_count"))
    kept = stored.groupBy("day").agg(F.count("*").alias("stored_count"))
    left_out = rejected.groupBy("day").agg(F.count("*").alias("rejected_count"))
    out = source.join(kept, "day", "left").join(left_out, "day", "left").fillna(0)
    return out.select("day", "source_count", "stored_count", "rejected_count",
                      (F.col("source_count") - F.col("rejected_count") - F.col("stored_count")).alias("duplicate_count"),
                      F.when(F.col("source_count") == F.col("stored_count"), "success").otherwise("fail").alias("status"))


def backfill(t: Tables, kind: str, stores: str, days_per_load: int = 7, most_loads: int | None = None,
             order: list[str] | None = None) -> list[str]:
    """Load every delivery day that the store doesn't hold yet; return the days loaded in this run.

    Some days at a time are loaded and published together. A stop loses at most the load under way, and the
    next run begins with its days. ``most_loads`` ends a run early.
    """
    finished = set(DayStore(t.spark, f"{stores}/{kind}").days())
    todo = [d for d in (order or delivery_days(t, kind)) if d not in finished]
    loads = [todo[k:k + days_per_load] for k in range(0, len(todo), days_per_load)][:most_loads]
    return [day for days in loads for day in load_days(t, kind, stores, days)]


CODE_COLUMNS = ["amt_trans", "tran_code", "tran_code_desc", "tran_code_matched"]


def restate_codes(spark: SparkSession, stores: str, txn_codes: DataFrame) -> DataFrame | None:
    """Give stored clearing rows the transaction codes of a corrected table, and return the rows that change.

    Each row returned has the columns that follow from its code as ``old_`` and ``new_`` ones; they are kept in
    the table ``clearing_restated``. Days with changes are written anew and published together; their earlier
    versions stay readable, and other days aren't touched. None if nothing was ever stored.
    """
    store = DayStore(spark, f"{stores}/clearing")
    rows = store.read()
    if rows is None:
        return None
    before = rows.select("*", *[F.col(c).alias(f"old_{c}") for c in CODE_COLUMNS]).drop(*CODE_COLUMNS)
    after = join_txn_code(before.withColumn("amt_trans", F.col("src_amount")), txn_codes)
    changed = ~F.lit(True)
    for c in CODE_COLUMNS:
        changed |= ~F.col(c).eqNullSafe(F.col(f"old_{c}"))
    changes = after.filter(changed).select("day", "id", *[x for c in CODE_COLUMNS for x in (F.col(f"old_{c}"), F.col(c).alias(f"new_{c}"))])
    log = DayStore(spark, f"{stores}/clearing_restated")
    changes = with_month(changes)
    version = log.write(changes)
    found = log.written(version, changes.schema)
    days = sorted(r[0] for r in found.select("day").distinct().collect())
    if days:
        store.replace(after.filter(F.col("day").isin(days)).select(rows.columns), days)
        log.publish(version, days, changes.schema)
    return found.drop("month")
