"""Per-merchant ten-minute transmission-time windows over the streamed clearing journal.

Each micro-batch is decoded as the daily load decodes it. Every stored record contributes
(merchant, window, amount) to a contribution table keyed like the store, by (day, id) with
the greatest (file, line) winning, and partitioned by the window's date. A record's id holds
its transmission time and merchant, so a replaced record stays in the same window; a batch
therefore rereads and recounts only the window dates it touched, and every record counts
once however late it comes. An event-time watermark (greatest time seen minus a delay) is
kept beside the totals; records older than the watermark when they arrive are also written
to a late-records table, and each batch's recounted windows are appended to an update log.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwing.functions.money import TOTAL_TYPE
from clearwing.session import work_dir
from clearwing.sinks.keyed_store import overwrite_partitions, read_store, upsert_keyed
from clearwing.sources.tables import Tables
from clearwing.streaming.loads import clearing_batch_rows, table_stream

WINDOW_SECONDS = 600
# Year given to month-day transmission times when they become event times.
EVENT_YEAR = "2024"


def event_time(mmddhhmmss: Column) -> Column:
    """Transmission time ``MMddHHmmss`` as a UTC timestamp in the event year."""
    return F.try_to_timestamp(F.concat(F.lit(EVENT_YEAR), mmddhhmmss), F.lit("yyyyMMddHHmmss"))


def window_start(ts: Column, seconds: int = WINDOW_SECONDS) -> Column:
    """Start of the tumbling window (aligned to midnight UTC) holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_timestamp(ts) / seconds) * seconds)


def window_totals(rows: DataFrame) -> DataFrame:
    ts = event_time(F.col("transmsn_date_time"))
    return rows.filter(ts.isNotNull()).groupBy("card_accptr_id", window_start(ts).alias("window_start")).agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amt_trans").cast(TOTAL_TYPE).alias("amount_total"))


def run_merchant_windows(spark: SparkSession, base_dir: str, state_dir: str, watermark_delay_seconds: int = 3600,
                         max_files_per_trigger: int | None = None, source: DataFrame | None = None) -> None:
    """Run the windowed totals stream until all available input is processed."""
    t = Tables(spark, base_dir)
    work_dir(spark)
    contrib_path = os.path.join(state_dir, "window_contributions")
    totals_path = os.path.join(state_dir, "window_totals")
    late_path = os.path.join(state_dir, "late_records")
    updates_path = os.path.join(state_dir, "window_updates")
    mark_path = os.path.join(state_dir, "watermark")
    stream = source if source is not None else table_stream(spark, base_dir, "clearing_lines", max_files_per_trigger)

    def merge(batch: DataFrame, epoch: int) -> None:
        stored, _ = clearing_batch_rows(batch, t)
        ts = event_time(F.col("transmsn_date_time"))
        contrib = stored.filter(ts.isNotNull()).select(
            "day", "id", "card_accptr_id", "amt_trans", "transmsn_date_time", "src_file", "src_line",
            window_start(ts).alias("window_start"),
        ).withColumn("wday", F.date_format("window_start", "yyyyMMdd")).persist()
        wdays = upsert_keyed(spark, contrib, contrib_path, key=("wday", "day", "id"), partition_cols=("wday",),
                             newer_wins=False, scope_col="wday")
        if not wdays:
            contrib.unpersist()
            return
        mark_df = read_store(spark, mark_path)
        mark = mark_df.first()["max_event"] if mark_df is not None else None
        if mark is not None:
            cutoff = F.lit(mark) - F.expr(f"INTERVAL {watermark_delay_seconds} SECONDS")
            contrib.filter(event_time(F.col("transmsn_date_time")) < cutoff) \
                .select("day", "id", "card_accptr_id", "transmsn_date_time").withColumn("epoch", F.lit(epoch)) \
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(late_path)
        touched = contrib.select("card_accptr_id", "window_start").distinct()
        recounted = (
            read_store(spark, contrib_path).filter(F.col("wday").isin(wdays))
            .groupBy("wday", "card_accptr_id", "window_start")
            .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amt_trans").cast(TOTAL_TYPE).alias("amount_total"))
        )
        overwrite_partitions(recounted, totals_path, ["wday"])
        read_store(spark, totals_path).filter(F.col("wday").isin(wdays)).join(
            touched, ["card_accptr_id", "window_start"], "left_semi").withColumn("epoch", F.lit(epoch)) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(updates_path)
        top = contrib.select(F.max(event_time(F.col("transmsn_date_time"))).alias("m")).first()["m"]
        if top is not None and (mark is None or top > mark):
            spark.createDataFrame([(top,)], "max_event timestamp").write.mode("overwrite").parquet(mark_path)
        contrib.unpersist()

    query = stream.writeStream.foreachBatch(merge).option("checkpointLocation", os.path.join(state_dir, "checkpoint")) \
        .trigger(availableNow=True).start()
    query.awaitTermination()


def final_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(state_dir, "window_totals")).select(
        "card_accptr_id", "window_start", "txn_count", "amount_total")
