"""Card BIN lookup: shapes ranked by popularity, equi-joins per shape, first matching shape wins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clearwing.functions.text import jtrim
from clearwing.operators.dimensions import label_list
from clearwing.operators.identity import south_card_label
from clearwing.operators.lookups import bank_directory

CODE_LIST_COLUMNS = [
    "issuing_institution", "issuing_object", "card_level", "partner",
    "currency", "medium", "functions", "special_func",
]


def rank_bin_shapes(card_bins: DataFrame) -> DataFrame:
    """Shapes (start position, segment length) with their row counts and matching priority.

    Priority 1 is the shape with the most rows (repeated rows count); ties go to the longer
    segment, then the smaller start. This order decides which BIN a card gets.
    """
    shapes = card_bins.select(
        F.col("start_pos").try_cast("int").alias("start_pos"), F.length("the_card_segment").alias("seg_len")
    ).groupBy("start_pos", "seg_len").agg(F.count(F.lit(1)).alias("rows"))
    # A BIN table holds a handful of shapes, so ranking them needs no partitioning.
    w = Window.orderBy(F.col("rows").desc(), F.col("seg_len").desc(), F.col("start_pos").asc())
    return shapes.withColumn("priority", F.row_number().over(w))


def match_card_bins(cards: DataFrame, card_bins: DataFrame, card_col: str = "card") -> DataFrame:
    """The BIN row of each distinct card: the first shape, in priority order, with a matching segment.

    A card matches a BIN row of a shape when its characters from the one-based start, as long
    as the segment, equal the segment and its length equals the row's card length. The shape
    list is short, so every card is expanded to one candidate slice per shape and joined to the
    BIN rows by equality.
    Returns card, segment, bank_code, card_type, card_len, start_pos (all text).
    """
    distinct_cards = cards.select(F.col(card_col).alias("card")).filter(F.col("card") != "").distinct()
    return _best_bins(distinct_cards, card_bins, "inner").select(
        F.col("card").alias(card_col), "m.segment", "m.bank_code", "m.card_type", "m.card_len", "m.start_pos"
    )


def with_bank_code(per_card: DataFrame, card_bins: DataFrame) -> DataFrame:
    """``per_card``, which has one row per card, with the bank_code of the card's BIN row, or ``""``.

    The other columns travel through the match, so that what they are computed from is read once.
    """
    return _best_bins(per_card, card_bins, "left").select(
        *per_card.columns, F.coalesce("m.bank_code", F.lit("")).alias("bank_code"))


def _best_bins(per_card: DataFrame, card_bins: DataFrame, how: str) -> DataFrame:
    """Rows that are unique by card with ``m``, their BIN row; with ``how`` "left" also those without one."""
    shapes = rank_bin_shapes(card_bins).collect()
    shape_array = F.array(*[
        F.struct(F.lit(s["start_pos"]).alias("sp"), F.lit(s["seg_len"]).alias("sl"), F.lit(s["priority"]).alias("pr"))
        for s in shapes if s["start_pos"] is not None
    ])
    carried = [c for c in per_card.columns if c != "card"]
    fitting = F.filter(shape_array, lambda s: F.length("card") >= s["sp"] + s["sl"] - 1)
    candidates = (
        per_card.select("card", *carried, F.explode_outer(fitting).alias("s"))
        .select("card", *carried, "s.sp", "s.sl", "s.pr")
        .withColumn("slice", F.substring(F.col("card"), F.col("sp"), F.col("sl")))
        .withColumn("clen", F.length("card"))
    )
    bins = (
        card_bins.select(
            F.col("start_pos").try_cast("int").alias("b_sp"),
            F.length("the_card_segment").alias("b_sl"),
            F.col("card_len").try_cast("int").alias("b_clen"),
            F.col("the_card_segment").alias("segment"),
            "bank_code", "card_type", "card_len", "start_pos",
        )
    )
    matched = candidates.join(
        bins,
        (candidates["sp"] == bins["b_sp"]) & (candidates["sl"] == bins["b_sl"])
        & (candidates["slice"] == bins["segment"]) & (candidates["clen"] == bins["b_clen"]),
        how,
    )
    bin_row = F.struct("pr", "segment", "bank_code", "card_type", "card_len", "start_pos")
    return matched.groupBy("card").agg(
        F.min(F.when(F.col("segment").isNotNull(), bin_row)).alias("m"), *[F.first(c).alias(c) for c in carried])


def describe_card_bins(card_bins: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Each BIN row, in table order, with its bank name, label lists ``[l1,l2,...]`` and south-card text.

    Code lists are exploded with their positions, labelled by a broadcast join and regrouped
    per row in order; an unknown code keeps an empty slot.
    """
    ordered = card_bins.withColumn("_mid", F.monotonically_increasing_id())
    # The BIN table is a fixed-size dimension, so numbering its rows in one partition is bounded.
    numbered = ordered.withColumn("row_no", F.row_number().over(Window.orderBy("_mid")).cast("bigint")).drop("_mid")
    labels = (label_list(code_labels, "choose_item").select(
        F.col("code").alias("_code"), jtrim("label").alias("_label")))
    stacked = numbered.select(
        "row_no",
        F.explode(F.array(*[F.struct(F.lit(c).alias("list"), F.col(c).alias("codes")) for c in CODE_LIST_COLUMNS])).alias("l"),
    ).select("row_no", "l.list", F.posexplode(F.split(F.col("l.codes"), ",")).alias("pos", "code"))
    labelled = stacked.join(labels, stacked["code"] == labels["_code"], "left").select(
        "row_no", "list", "pos", F.coalesce("_label", F.lit("")).alias("label")
    )
    rendered = labelled.groupBy("row_no", "list").agg(
        F.concat(
            F.lit("["),
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "label"))), lambda x: x["label"]), ","),
            F.lit("]"),
        ).alias("text")
    )
    wide = rendered.groupBy("row_no").agg(
        *[F.max(F.when(F.col("list") == c, F.col("text"))).alias(c) for c in CODE_LIST_COLUMNS]
    )
    banks = bank_directory(code_labels).select(F.col("code").alias("_bc"), F.col("label").alias("_bn"))
    base = numbered.select("row_no", "the_card_segment", "bank_code", "south_card")
    base = base.join(banks, base["bank_code"] == banks["_bc"], "left")
    return base.join(wide, "row_no", "left").select(
        "row_no", "the_card_segment", F.coalesce("_bn", F.lit("")).alias("bank_name"),
        *[F.coalesce(F.col(c), F.lit("[]")).alias(c) for c in CODE_LIST_COLUMNS],
        south_card_label(F.col("south_card")).alias("south_card_text"),
    )


# DuckDB statement of the shape ranking, over ``card_bins``.
RANK_BIN_SHAPES_SQL = """
SELECT start_pos, seg_len, rows,
       CAST(row_number() OVER (ORDER BY rows DESC, seg_len DESC, start_pos ASC) AS INTEGER) AS priority
FROM (SELECT TRY_CAST(start_pos AS INTEGER) AS start_pos, CAST(length(the_card_segment) AS INTEGER) AS seg_len,
             count(*) AS rows
      FROM card_bins GROUP BY 1, 2)
"""
