"""Fixed-layout report lines and per-segment top-k selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Report line layout: BIN block in brackets, then card, name, phone, ID, bank and card type.
REPORT_LINE_FORMAT = "[%-12s|%-8s|%-10s|%-12s]:%-20s#%s%s#%-15s#%-20s#%-8s#%-10s"
# Columns a name occupies per character, and the width the name column is padded to.
NAME_CHAR_WIDTH = 2
NAME_COLUMNS = 20


def render_report_line(segment: Column, bank_code: Column, card_type: Column, card_len: Column, card: Column,
                       name: Column, phone: Column, license: Column) -> Column:
    """One report line; each name character counts as two columns and fields are never cut."""
    pad = F.repeat(F.lit(" "), F.greatest(F.lit(NAME_COLUMNS) - F.lit(NAME_CHAR_WIDTH) * F.length(name), F.lit(0)))
    vals = [segment, bank_code, card_type, card_len, card, name, pad, phone, license, bank_code, card_type]
    return F.format_string(REPORT_LINE_FORMAT, *[F.coalesce(v, F.lit("")) for v in vals])


def top_k_per_segment(lines: DataFrame, k: int = 5, segment_col: str = "segment", line_col: str = "line") -> DataFrame:
    """Per segment, the ``k`` greatest lines in binary string order, copies counted separately.

    ``rank`` 1 is the greatest. Spark plans the rank filter as a partial group limit before
    the shuffle, so a hot segment ships at most ``k`` lines per task.
    """
    w = Window.partitionBy(segment_col).orderBy(F.col(line_col).desc())
    return lines.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def write_report(report: DataFrame, path: str, parts: int, segment_col: str = "segment",
                 descending: bool = False) -> None:
    """Write report lines as ``parts`` text files, range-partitioned on segment so blocks stay whole."""
    seg = F.col(segment_col).desc() if descending else F.col(segment_col).asc()
    (
        report.repartitionByRange(parts, seg)
        .sortWithinPartitions(seg, F.col("rank").asc(), F.col("line").desc())
        .select("line")
        .write.mode("overwrite")
        .text(path)
    )
