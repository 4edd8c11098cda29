"""Reading delivered files directly: text lines, GBK records, delimited lookup files and manifests.

Each reader returns the same shape as the delivered tables (``file_path``, ``line_no`` and
``line`` or ``raw``), so every job runs unchanged on raw files.

Line numbers are assigned without sorting a file in one task: rows are numbered inside each
input split (ids from ``monotonically_increasing_id`` are consecutive within a split), and each
split is offset by the line counts of the earlier splits of its file.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clearwing.functions.text import java_split, jtrim


def _numbered(df: DataFrame) -> DataFrame:
    """Add 1-based ``line_no`` per file to rows read in file order within each split."""
    rows = df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
        *[c for c in df.columns],
    )
    splits = rows.groupBy("file_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    # Splits of one file are few and ordered by their start offset.
    before = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).select(
        "file_path", "_block", "_first", "_offset")
    joined = rows.join(offsets, ["file_path", "_block"])
    return joined.withColumn("line_no", (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint")).drop(
        "_block", "_mid", "_first", "_offset")


def read_text_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """UTF-8 text files as ``(file_path, line_no, line)``; only ``\\n`` ends a line, so a ``\\r`` stays."""
    df = spark.read.option("lineSep", "\n").text(list(paths))
    return _numbered(df).select("file_path", "line_no", F.col("value").alias("line"))


def read_gbk_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Records of GBK files as ``(file_path, line_no, raw)``: the line bytes, undecoded."""
    df = spark.read.option("lineSep", "\n").text(list(paths))
    return _numbered(df).select("file_path", "line_no", F.col("value").cast("binary").alias("raw"))


def read_delimited(spark: SparkSession, paths: Sequence[str], separator: str, columns: dict[str, int],
                   trim: bool = False) -> DataFrame:
    """Positional fields of delimited files (no header, no quoting), split like Java's ``split``.

    ``columns`` maps output names to field positions; a missing position gives null. The
    ``line_no`` column keeps file order for "later line wins" lookups.
    """
    lines = read_text_lines(spark, paths)
    parts = java_split(F.col("line"), separator)
    out = lines.select("file_path", "line_no", parts.alias("_p"))
    cols = [(jtrim(F.get(F.col("_p"), i)) if trim else F.get(F.col("_p"), i)).alias(n) for n, i in columns.items()]
    return out.select("file_path", "line_no", *cols)


def read_manifest(spark: SparkSession, manifest_path: str) -> DataFrame:
    """A manifest of whitespace-separated ``input output`` pairs, one per line."""
    lines = read_text_lines(spark, [manifest_path]).filter(jtrim(F.col("line")) != "")
    parts = F.split(jtrim(F.col("line")), r"\s+")
    return lines.select(F.get(parts, 0).alias("input_path"), F.get(parts, 1).alias("output_path"))


def read_manifest_inputs(spark: SparkSession, manifest_path: str) -> DataFrame:
    """Every input listed in a manifest, a file or a folder of files, read as lines and labelled with its output path as ``batch``.

    The manifest is a short list of paths, so it is collected to name the files to scan; all
    inputs are read in one multi-path scan and joined back to their batch label.
    """
    pairs = read_manifest(spark, manifest_path)
    inputs = [r[0] for r in pairs.select("input_path").distinct().collect()]
    lines = read_text_lines(spark, inputs)
    labels = pairs.select(F.regexp_replace(bare_path(F.col("input_path")), "/+$", "").alias("_path"), F.col("output_path").alias("batch"))
    path, listed = bare_path(F.col("file_path")), [bare_text(i) for i in inputs]
    entry = F.when(path.isin(listed), path).otherwise(F.regexp_extract(path, "^(.*)/", 1))
    return lines.withColumn("_path", entry).join(labels, "_path").drop("_path")


_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def bare_path(col):
    """A path without its scheme and authority (``file:///a/b`` and ``/a/b`` both give ``/a/b``)."""
    return F.regexp_replace(col, _SCHEME, "")


def bare_text(path: str) -> str:
    """The same for a single path."""
    return re.sub(_SCHEME, "", path)
