"""Continuous loads: journal lines arrive as a stream and end in the same day-keyed store as the daily loads.

Each micro-batch is decoded exactly as the batch load decodes it (file choice, code table
and brand fees are static lookups) and merged into the store by ``foreachBatch``. The merge
keeps, per (day, id), the greatest (file, line) whatever the batch, so replaying a batch
after a restart changes nothing and arrival order does not matter. Progress lives in the
query's checkpoint under the shared work folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwing.plans import clearing as C
from clearwing.plans import disputes as DS
from clearwing.sinks.keyed_store import upsert_keyed
from clearwing.sources import delivery as D
from clearwing.sources.tables import Tables


# Each batch merges into the days it touches, so batches follow the size of what arrived and not the number of files.
BATCH_BYTES = 1 << 30


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files of one table (a file or a folder of files).

    A batch takes files of about ``BATCH_BYTES`` together, or at most ``max_files_per_trigger`` files if that is given.
    """
    path = os.path.join(base_dir, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(*limit)
    if os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def clearing_batch_rows(batch: DataFrame, t: Tables) -> tuple[DataFrame, DataFrame]:
    """Stored rows and rejects of one micro-batch of clearing lines, as the daily load makes them."""
    made = C.clearing_rows(t, C.selected_journal_lines(batch, D.chosen_files(t.delivery_files, "clearing")))
    return made.accepted, made.rejected


def dispute_batch_rows(batch: DataFrame, t: Tables) -> tuple[DataFrame, DataFrame]:
    made = DS.dispute_rows(C.selected_journal_lines(batch, D.chosen_files(t.delivery_files, "dispute")))
    return made.accepted, made.rejected


def run_stream_load(spark: SparkSession, base_dir: str, kind: str, store: str, checkpoint: str,
                    quarantine: str, max_files_per_trigger: int | None = None, source: DataFrame | None = None) -> None:
    """Run the continuous load of ``kind`` (clearing or dispute) until all available input is stored."""
    t = Tables(spark, base_dir)
    table = "clearing_lines" if kind == "clearing" else "dispute_lines"
    stream = source if source is not None else table_stream(spark, base_dir, table, max_files_per_trigger)
    make = clearing_batch_rows if kind == "clearing" else dispute_batch_rows

    def merge(batch: DataFrame, epoch: int) -> None:
        stored, rejected = make(batch, t)
        upsert_keyed(spark, stored, store, newer_wins=False)
        # Rejects of a batch are written under its epoch, so a replayed batch overwrites them.
        rejected.withColumn("epoch", F.lit(epoch)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(quarantine)

    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

