"""Card-prefix profiles: per delivered file, count lines per (12-character prefix, area, bank); merge and label.

Counting is a partial-then-final hash aggregate, so a hot prefix costs one small group per
task. Staged partials are Parquet partitioned by batch (the delivered file).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwing.functions.text import jtrim, slice_text
from clearwing.operators.dimensions import label_list
from clearwing.operators.lookups import join_label
from clearwing.sinks.keyed_store import overwrite_partitions, read_store
from clearwing.sources.tables import Tables

PREFIX_LENGTH = 12
CARD_SLICE = (42, 61)
ISSUER_SLICE = (252, 263)


def prefix_keys(lines: DataFrame) -> DataFrame:
    """``(batch, prefix, area, bank)`` of every line whose trimmed card has 12 or more characters.

    No record-length check: a short line simply yields a short or empty slice.
    """
    card = jtrim(slice_text(F.col("line"), *CARD_SLICE))
    issuer = jtrim(slice_text(F.col("line"), *ISSUER_SLICE))
    return lines.filter(F.length(card) >= PREFIX_LENGTH).select(
        F.col("file_path").alias("batch"),
        F.substring(card, 1, PREFIX_LENGTH).alias("prefix"),
        F.substring(issuer, 5, 4).alias("area"),
        F.substring(issuer, 1, 4).alias("bank"),
    )


def count_prefix_area(lines: DataFrame) -> DataFrame:
    """Partial counts per (batch, prefix, area, bank); repeated lines count each time."""
    return prefix_keys(lines).groupBy("batch", "prefix", "area", "bank").agg(F.count(F.lit(1)).alias("count"))


def stage_prefix_counts_job(spark: SparkSession, base_dir: str, staging: str) -> None:
    """Write partial counts partitioned by batch; rerunning a batch replaces only its partials."""
    overwrite_partitions(count_prefix_area(Tables(spark, base_dir).clearing_lines), staging, ["batch"])


def merge_partial_counts(partials: DataFrame) -> DataFrame:
    """Sum staged counts per (prefix, area, bank) over all batches."""
    return partials.groupBy("prefix", "area", "bank").agg(F.sum("count").cast("bigint").alias("count"))


def labelled_counts(counts: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Add area and bank labels (codes and labels trimmed, later line wins); a miss gives the code itself."""
    out = join_label(counts, "area", label_list(code_labels, "area", trim=True), "area_label", fallback_to_code=True)
    return join_label(out, "bank", label_list(code_labels, "bank_label", trim=True), "bank_label", fallback_to_code=True)


def _sorted_map(key, value):
    entries = F.array_sort(F.collect_set(F.struct(key.alias("k"), value.alias("v"))))
    return F.map_from_entries(entries)


def profile_prefixes(labelled: DataFrame, combine: str = "max") -> DataFrame:
    """One profile per prefix: bank code to label, area code to label, and area label to count.

    Where several (area, bank) keys share an area label, the largest count is kept
    (``combine='max'``, the established rule), or the counts are added (``combine='sum'``).
    """
    agg = F.max("count") if combine == "max" else F.sum("count")
    per_label = labelled.groupBy("prefix", "area_label").agg(agg.cast("bigint").alias("n"))
    counts = per_label.groupBy("prefix").agg(_sorted_map(F.col("area_label"), F.col("n")).alias("count"))
    banks = labelled.select("prefix", "bank", "bank_label").distinct().groupBy("prefix").agg(
        _sorted_map(F.col("bank"), F.col("bank_label")).alias("bank_desc"))
    areas = labelled.select("prefix", "area", "area_label").distinct().groupBy("prefix").agg(
        _sorted_map(F.col("area"), F.col("area_label")).alias("area_desc"))
    return (
        banks.join(areas, "prefix").join(counts, "prefix")
        .select(F.col("prefix").alias("cardbin"), "bank_desc", "area_desc", "count")
        .orderBy("cardbin")
    )


def build_profiles(partials: DataFrame, code_labels: DataFrame, combine: str = "max") -> DataFrame:
    return profile_prefixes(labelled_counts(merge_partial_counts(partials), code_labels), combine)


def build_prefix_profiles_job(spark: SparkSession, base_dir: str, staging: str, target: str) -> DataFrame:
    """Merge all staged partials into profiles stored by prefix, replacing earlier ones."""
    partials = read_store(spark, staging)
    profiles = build_profiles(partials, Tables(spark, base_dir).code_labels)
    profiles.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# DuckDB statements of the prefix counts and their labels, over ``clearing_lines`` and ``code_labels``.
STAGE_PREFIX_COUNTS_SQL = r"""
SELECT batch, substring(card, 1, 12) AS prefix, substring(issuer, 5, 4) AS area, substring(issuer, 1, 4) AS bank,
       count(*) AS count
FROM (SELECT file_path AS batch,
             regexp_replace(substring(line, 43, 19), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS card,
             regexp_replace(substring(line, 253, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS issuer
      FROM clearing_lines)
WHERE length(card) >= 12
GROUP BY 1, 2, 3, 4
"""

JOIN_CODE_LABELS_SQL = r"""
WITH counts AS (
  SELECT prefix, area, bank, CAST(sum(count) AS BIGINT) AS count FROM (""" + STAGE_PREFIX_COUNTS_SQL + r""") GROUP BY 1, 2, 3
),
labels AS (
  SELECT list_name, code, arg_max(label, line_no) AS label
  FROM (SELECT list_name, regexp_replace(code, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS code, regexp_replace(label, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS label, line_no FROM code_labels
        WHERE list_name IN ('area', 'bank_label'))
  GROUP BY 1, 2
)
SELECT c.prefix, c.area, c.bank, c.count, COALESCE(a.label, c.area) AS area_label, COALESCE(b.label, c.bank) AS bank_label
FROM counts c
LEFT JOIN labels a ON a.list_name = 'area' AND a.code = c.area
LEFT JOIN labels b ON b.list_name = 'bank_label' AND b.code = c.bank
"""

BUILD_PREFIX_PROFILES_SQL = r"""
WITH counts AS (""" + JOIN_CODE_LABELS_SQL + r"""),
per_label AS (SELECT prefix, area_label, max(count) AS n FROM counts GROUP BY 1, 2),
banks AS (
  SELECT prefix, map_from_entries(list({'k': bank, 'v': bank_label} ORDER BY bank)) AS bank_desc
  FROM (SELECT DISTINCT prefix, bank, bank_label FROM counts) GROUP BY prefix
),
areas AS (
  SELECT prefix, map_from_entries(list({'k': area, 'v': area_label} ORDER BY area)) AS area_desc
  FROM (SELECT DISTINCT prefix, area, area_label FROM counts) GROUP BY prefix
),
cnt AS (
  SELECT prefix, map_from_entries(list({'k': area_label, 'v': n} ORDER BY area_label)) AS count
  FROM per_label GROUP BY prefix
)
SELECT b.prefix AS cardbin, b.bank_desc, a.area_desc, c.count
FROM banks b JOIN areas a ON a.prefix = b.prefix JOIN cnt c ON c.prefix = b.prefix
"""

