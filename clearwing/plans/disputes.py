"""Daily dispute load: chosen GBK dispute journals to day-keyed, decoded dispute records.

Fields are cut from the record bytes before decoding, so a double-byte merchant name never
shifts the fields after it. There is no lookup; repeated ids resolve on one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearwing.operators.decode import DISPUTE_COLUMNS, Decoded, decode_dispute
from clearwing.plans.clearing import selected_journal_lines
from clearwing.sinks.keyed_store import keep_latest
from clearwing.sources import delivery as D
from clearwing.sources.tables import Tables

STORE_COLUMNS = ["day", "institution", "id", *DISPUTE_COLUMNS, "data_source"]


def dispute_records(t: Tables, day: str | None = None) -> Decoded:
    """The rows the dispute load stores (one per (day, id)) and the records it quarantines."""
    files = D.chosen_files(t.delivery_files, "dispute", day)
    lines = t.dispute_lines
    if day is not None:
        lines = lines.filter(F.col("file_path").contains(f"/{day}/"))
    return dispute_rows(selected_journal_lines(lines, files))


def dispute_rows(lines: DataFrame) -> Decoded:
    """Stored rows and rejects of chosen journal records, which carry their delivery day and institution."""
    decoded = decode_dispute(lines, keep=("file_path", "line_no", "day", "institution"), with_id=True)
    rows = decoded.accepted.withColumn("data_source", D.data_source(F.col("file_path")))
    rows = keep_latest(rows, ["day", "id"], ["file_path", "line_no"])
    stored = rows.select(
        *STORE_COLUMNS,
        F.substring("day", 1, 6).alias("month"),
        F.col("file_path").alias("src_file"),
        F.col("line_no").alias("src_line"),
    )
    return Decoded(stored, decoded.rejected, decoded.tagged)


def load_dispute_rows(t: Tables) -> DataFrame:
    return dispute_records(t).accepted.select(*STORE_COLUMNS)


def chargeback_rows(t: Tables) -> DataFrame:
    """Records of the chargeback feed, of every file, as the dispute load would store them."""
    return dispute_rows(D.with_folder_columns(t.chargeback_lines)).accepted.select(*STORE_COLUMNS)
