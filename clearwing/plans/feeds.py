"""Watching the feeds: how institutions fill their fields, what they fail to deliver, and what no load ever stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clearwing.functions import layouts as L
from clearwing.operators.decode import decode_clearing
from clearwing.plans.audit import count_file_lines
from clearwing.sources import delivery as D
from clearwing.sources.tables import Tables

TEXT_FIELDS = [name for name, _, _, kind, _ in L.CLEARING_FIELDS if kind == "text"]


def field_profiles(stored: DataFrame, fields: list[str] = TEXT_FIELDS) -> DataFrame:
    """Per institution and field: rows, empty ones, distinct values, least, greatest and most frequent value.

    Empty texts count as rows only. All fields are counted in one pass, first by value, so that a value in very many
    rows is one row of the second step.
    """
    long = stored.unpivot(["institution"], fields, "field", "value")
    values = long.groupBy("institution", "field", "value").agg(F.count("*").alias("n"))
    filled = F.when(F.col("value") != "", F.col("value"))
    found = values.groupBy("institution", "field").agg(
        F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(filled.isNull(), F.col("n"))), F.lit(0)).alias("empty_count"),
        F.count(filled).alias("distinct_count"), F.min(filled).alias("min_value"), F.max(filled).alias("max_value"),
        F.min(F.when(filled.isNotNull(), F.struct((-F.col("n")).alias("n"), "value"))).alias("top"))
    return found.select("institution", "field", "row_count", "empty_count", "distinct_count", "min_value", "max_value",
                        F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_count"))


def unstored_records(t: Tables, stored: DataFrame) -> DataFrame:
    """Clearing records that some file delivered and no row of ``stored`` has, whatever the day.

    reason is ``rejected`` if one of the record's lines lies in a file that the load chose, else ``file_not_chosen``.
    """
    chosen = D.chosen_files(t.delivery_files, "clearing").select("file_path", F.lit(True).alias("chosen"))
    lines = decode_clearing(t.clearing_lines, with_id=True).accepted.select("id", "file_path", "amt_trans")
    # Lines are counted by file first, so the listing joins to one row for each record and file.
    files = lines.groupBy("id", "file_path").agg(F.count("*").alias("lines"), F.min("amt_trans").alias("amt_trans")).join(chosen, "file_path", "left")
    records = files.groupBy("id").agg(
        F.min(D.path_day(F.col("file_path"))).alias("first_day"), F.sum("lines").alias("lines"), F.count("*").alias("files"),
        F.min("amt_trans").alias("amt_trans"), F.when(F.count("chosen") > 0, "rejected").otherwise("file_not_chosen").alias("reason"))
    return records.join(stored.select("id"), "id", "left_anti")


USUAL_DAYS = 7  # calendar days before a day that tell what is usual


def delivery_volumes(t: Tables) -> DataFrame:
    """Per journal kind, institution and calendar day: records delivered, what was usual, days of silence, and a status.

    Days run from an institution's first records to the last day folder of anybody. status is ``new`` while a week of history is lacking,
    else ``missing``, ``low`` (under half of the usual), ``high`` (over twice) or ``usual``. The usual is the median of the seven days before.
    """
    daily = count_file_lines(t).groupBy("kind", "institution", "day").agg(F.sum("records").alias("records")).filter("records > 0")
    last = D.with_folder_columns(t.delivery_files).agg(F.max("day")).first()[0]
    date = lambda day: F.to_date(day, "yyyyMMdd")
    # One row for each institution and kind, and for each of its days.
    spans = daily.groupBy("kind", "institution").agg(F.min("day").alias("first"))
    span = F.transform(F.sequence(date("first"), date(F.lit(last))), lambda d: F.date_format(d, "yyyyMMdd"))
    days = spans.select("kind", "institution", F.explode(span).alias("day"))
    each = Window.partitionBy("kind", "institution").orderBy("day")
    before = F.array_sort(F.collect_list("records").over(each.rowsBetween(-USUAL_DAYS, -1)))
    heard = F.last(F.when(F.col("records") > 0, F.col("day")), ignorenulls=True).over(each)
    out = days.join(daily, ["kind", "institution", "day"], "left").fillna(0, ["records"]).select(
        "*", before.alias("before"), F.datediff(date("day"), date(heard)).cast("bigint").alias("silent_days"))
    out = out.withColumn("usual_records", F.when(F.size("before") == USUAL_DAYS, F.get("before", F.lit(USUAL_DAYS // 2))))
    records, usual = F.col("records"), F.col("usual_records")
    status = (F.when(usual.isNull(), "new").when((records == 0) & (usual != 0), "missing").when(2 * records < usual, "low")
              .when(records > 2 * usual, "high").otherwise("usual"))
    return out.select("kind", "institution", "day", "records", "usual_records", "silent_days", status.alias("status"))
