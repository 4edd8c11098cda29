"""Identity lists: rendering, parsing, one-to-one resolution and exclusion of reported cards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearwing.functions.text import cjk_only, java_split, jtrim

# Report labels of settlement card types and of the BIN south-card flag.
CARD_TYPE_LABELS = {"credit": "信用卡", "debit": "借记卡"}
CARD_TYPE_OTHER = "None"
SOUTH_CARD_YES = "是"
SOUTH_CARD_NO = "否"

IDENTITY_FIELDS = ["bank", "card", "name", "license", "phone", "cvn", "card_type"]


def card_type_label(col: Column) -> Column:
    out = None
    for code, label in CARD_TYPE_LABELS.items():
        out = F.when(col == code, F.lit(label)) if out is None else out.when(col == code, F.lit(label))
    return out.otherwise(F.lit(CARD_TYPE_OTHER))


def south_card_label(col: Column) -> Column:
    return F.when(col == "1", F.lit(SOUTH_CARD_YES)).otherwise(F.lit(SOUTH_CARD_NO))


def render_identity_line(bank_name: Column, card: Column, name: Column, license: Column, phone: Column,
                         type_label: Column) -> Column:
    """``bank#card#name#id#phone##type``; the sixth slot (card verification) is always empty.

    With no card, bank name and type are blank too.
    """
    has_card = card != ""
    return F.concat_ws(
        "#",
        F.when(has_card, bank_name).otherwise(F.lit("")),
        card, name, license, phone, F.lit(""),
        F.when(has_card, type_label).otherwise(F.lit("")),
    )


def parse_identity_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split ``#`` lines into the seven identity fields; only lines with exactly 7 fields are kept.

    Splitting drops trailing empty fields, so card-less lines (whose tail is blank) fall out.
    """
    parts = java_split(F.col(line_col), "#")
    return lines.withColumn("_p", parts).filter(F.size("_p") == 7).select(
        "*", *[F.get(F.col("_p"), i).alias(n) for i, n in enumerate(IDENTITY_FIELDS)]
    ).drop("_p")


def clean_name(col: Column) -> Column:
    """Only characters U+4E00 to U+9FA5 of the name, in order."""
    return cjk_only(col)


def clean_phone(col: Column) -> Column:
    """The phone when it has exactly 11 characters, digits or not; else ``""``."""
    return F.when(F.length(col) == 11, col).otherwise(F.lit(""))


def keep_unambiguous(df: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Keep rows whose ``key`` has exactly one distinct tuple of ``values`` (compared as exact text).

    One aggregation per key (min and max of the tuple), then a semi-join back; a hot key is
    a single partially aggregated group, never a collected list.
    """
    tup = F.struct(*[F.col(v) for v in values])
    ok = df.groupBy(key).agg((F.min(tup) == F.max(tup)).alias("_one")).filter("_one").select(key)
    return df.join(ok, key, "left_semi")


def resolve_pairs(df: DataFrame, card_values: Sequence[str], id_values: Sequence[str]) -> DataFrame:
    """Cards with one distinct ``card_values`` tuple, then, among those, IDs with one ``id_values`` tuple.

    The two passes run in this order; testing both keys at once gives a different answer.
    """
    by_card = keep_unambiguous(df, "card", card_values)
    return keep_unambiguous(by_card, "license", id_values)


def report_cards(report_lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Cards of an earlier report: the trimmed text between the first ``:`` and the next ``#``."""
    line = F.col(line_col)
    pos = F.instr(line, ":")
    tail = line.substr(pos + F.lit(1), F.length(line) + F.lit(1))
    card = jtrim(F.substring_index(tail, "#", 1))
    return report_lines.filter(pos > 0).select(card.alias("card")).distinct()


def exclude_cards(identities: DataFrame, cards: DataFrame, card_col: str = "card") -> DataFrame:
    """Drop identities whose card (untrimmed) equals a reported card."""
    return identities.join(cards.withColumnRenamed("card", card_col), card_col, "left_anti")
