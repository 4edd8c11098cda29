"""Cardholder identity chain: extract per settlement file, consolidate, then report per BIN segment.

Every step is a DataFrame job; staged partials are Parquet partitioned by batch, so a rerun
of one settlement file replaces only its partials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwing.functions.text import jtrim
from clearwing.operators.bins import match_card_bins
from clearwing.operators.identity import (
    card_type_label,
    clean_name,
    clean_phone,
    exclude_cards,
    parse_identity_lines,
    render_identity_line,
    report_cards,
    resolve_pairs,
)
from clearwing.operators.lookups import bank_directory
from clearwing.operators.memo import extract_identities
from clearwing.operators.reporting import render_report_line, top_k_per_segment, write_report
from clearwing.session import work_dir
from clearwing.sinks.keyed_store import overwrite_partitions
from clearwing.sources.tables import Tables

STAGED_COLUMNS = ["batch", "bank", "card", "name", "license", "phone", "card_type"]


def memo_identities(t: Tables) -> DataFrame:
    """Identities extracted by the merchant rules, one row per kept settlement line."""
    identities, _ = extract_identities(t.settlement_lines)
    return identities


def staged_identities(t: Tables) -> DataFrame:
    """Per settlement file (the batch), the identities its memos yield; repeated lines stay repeated."""
    return memo_identities(t).select(
        F.col("file_path").alias("batch"), "bank", "card", "name", "license", "phone", "card_type"
    )


def stage_identities_job(spark: SparkSession, base_dir: str, staging: str, quarantine: str | None = None) -> None:
    """Write identity partials partitioned by batch; rows whose rule cannot apply go to ``quarantine``."""
    t = Tables(spark, base_dir)
    identities, rejected = extract_identities(t.settlement_lines)
    overwrite_partitions(
        identities.select(F.col("file_path").alias("batch"), *STAGED_COLUMNS[1:]), staging, ["batch"]
    )
    if quarantine:
        overwrite_partitions(rejected.withColumnRenamed("file_path", "batch"), quarantine, ["batch"])


def consolidated_identities(staged: DataFrame, code_labels: DataFrame, sort: bool = True) -> DataFrame:
    """Distinct identity tuples with bank names and card-type labels, as ``#`` lines sorted by name.

    Distinct runs before the bank lookup, so equal rendered lines may repeat.
    """
    distinct = staged.select("bank", "card", "name", "license", "phone", "card_type").distinct()
    banks = bank_directory(code_labels).select(F.col("code").alias("_bc"), F.col("label").alias("_bn"))
    named = distinct.join(banks, distinct["bank"] == banks["_bc"], "left")
    line = render_identity_line(
        F.coalesce(F.col("_bn"), F.lit("")), F.col("card"), F.col("name"), F.col("license"), F.col("phone"),
        card_type_label(F.col("card_type")),
    )
    out = named.select(line.alias("line"), "name")
    return out.orderBy("name", "line") if sort else out


def consolidate(t: Tables, sort: bool = True) -> DataFrame:
    return consolidated_identities(staged_identities(t), t.code_labels, sort)


def write_identity_list(identities: DataFrame, path: str) -> None:
    """One text list sorted by name (range-partitioned, so part files concatenate in order)."""
    identities.select("line").write.mode("overwrite").text(path)


# ---------------------------------------------------------------- reports


def _matched_lines(ids: DataFrame, card_bins: DataFrame, show_phone: bool) -> DataFrame:
    """Render report lines for identities (fields card, name, license, phone) matched to BINs."""
    ids = ids.drop("card_type")
    bins = match_card_bins(ids.select("card"), card_bins)
    matched = ids.join(bins, "card", "inner")
    phone = clean_phone(F.col("phone")) if show_phone else F.lit("")
    return matched.select(
        "segment", "card", "clean_name",
        render_report_line(F.col("segment"), F.col("bank_code"), F.col("card_type"), F.col("card_len"),
                           F.col("card"), F.col("clean_name"), phone, F.col("license")).alias("line"),
    )


def identity_list(t: Tables) -> DataFrame:
    """The consolidated identity lines, materialized once in the shared work folder.

    The three reports and the exclusion lists all start from this list; a reliable
    checkpoint keeps each report's plan to its own steps instead of the whole chain.
    """
    work_dir(t.spark)
    return consolidate(t, sort=False).select("line").checkpoint()


def card_name_lines(t: Tables, identities: DataFrame | None = None) -> DataFrame:
    """Rendered card-and-name lines with their segment, before the top five are chosen."""
    lines = identities if identities is not None else consolidate(t, sort=False).select("line")
    ids = parse_identity_lines(lines)
    ids = ids.filter(F.length(jtrim("card")) > 0).withColumn("clean_name", clean_name(jtrim("name")))
    lines = _matched_lines(ids, t.card_bins, show_phone=True)
    return lines.filter(F.length("clean_name") >= 2)


def report_card_name_rows(t: Tables, identities: DataFrame | None = None) -> DataFrame:
    """Five card-and-name lines per segment, ordered by segment, then rank."""
    top = top_k_per_segment(card_name_lines(t, identities).select("segment", "line"))
    return top.select("segment", "line", F.col("rank").cast("int").alias("rank")).orderBy("segment", "rank")


def _id_report_input(identities: DataFrame, exclusion_report: DataFrame) -> DataFrame:
    ids = parse_identity_lines(identities)
    ids = ids.filter((F.length("card") > 0) & (F.length("license") >= 15))
    return exclude_cards(ids, report_cards(exclusion_report))


def report_card_id_rows(t: Tables, identities: DataFrame | None = None, exclusion: DataFrame | None = None) -> DataFrame:
    """Five one-to-one card and ID lines per segment, excluding cards of the card-and-name report."""
    identities = identities if identities is not None else identity_list(t)
    exclusion = exclusion if exclusion is not None else report_card_name_rows(t, identities).checkpoint()
    ids = _id_report_input(identities, exclusion)
    ids = resolve_pairs(ids, ["license", "name", "phone"], ["card", "name", "phone"])
    ids = ids.withColumn("clean_name", clean_name(jtrim("name")))
    lines = _matched_lines(ids, t.card_bins, show_phone=True).select("segment", "line").distinct()
    top = top_k_per_segment(lines)
    return top.select("segment", "line", F.col("rank").cast("int").alias("rank")).orderBy(F.col("segment").desc(), "rank")


def report_card_name_id_rows(t: Tables, identities: DataFrame | None = None,
                             exclusion: DataFrame | None = None) -> DataFrame:
    """Five one-to-one card, name and ID lines per segment, excluding cards of the card and ID report."""
    identities = identities if identities is not None else identity_list(t)
    exclusion = exclusion if exclusion is not None else report_card_id_rows(t, identities).checkpoint()
    ids = _id_report_input(identities, exclusion)
    ids = resolve_pairs(ids, ["name", "license"], ["card", "name"])
    ids = ids.withColumn("clean_name", clean_name(jtrim("name")))
    lines = _matched_lines(ids, t.card_bins, show_phone=False)
    lines = lines.filter(F.length("clean_name") >= 2).select("segment", "line").distinct()
    top = top_k_per_segment(lines)
    return top.select("segment", "line", F.col("rank").cast("int").alias("rank")).orderBy(F.col("segment").desc(), "rank")


def write_reports(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the three reports: card and name in ten parts, the two ID reports in one part each.

    Each report is materialized once and serves as the next report's exclusion list.
    """
    t = Tables(spark, base_dir)
    identities = identity_list(t)
    by_name = report_card_name_rows(t, identities).checkpoint()
    write_report(by_name, f"{out_dir}/card_name", 10)
    by_id = report_card_id_rows(t, identities, by_name).checkpoint()
    write_report(by_id, f"{out_dir}/card_id", 1, descending=True)
    write_report(report_card_name_id_rows(t, identities, by_id), f"{out_dir}/card_name_id", 1, descending=True)
