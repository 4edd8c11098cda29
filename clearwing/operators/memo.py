"""Cardholder identities from settlement memos: eight merchant rules, held as a small table joined on merchant."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearwing.functions import layouts as L
from clearwing.functions.text import java_split, jtrim, split_regex


@dataclass(frozen=True)
class MemoRule:
    """How one merchant's memo carries a cardholder's name, ID number and phone.

    ``column`` is the memo read, ``separator`` splits it (trailing empty tokens dropped),
    ``min_tokens`` is the guard. Positions are zero-based token indexes; ``*_value`` means
    the second of that token's ``:``-separated pieces. ``needs_colon`` adds a guard that the name
    token holds a ``:``. ``contains_guard`` replaces the token guard by "the memo holds the
    separator".
    """

    merchant: str
    column: str
    separator: str
    min_tokens: int
    name: int
    license: int | None = None
    phone: int | None = None
    name_value: bool = False
    license_value: bool = False
    needs_colon: bool = False
    contains_guard: bool = False


# The eight merchant memo rules: merchant code, memo column, separator, guard and token positions.
MEMO_RULES = [
    MemoRule("020052", "tfmemo1", "^", 17, name=7, license=6, phone=16),
    MemoRule("020148", "tfmemo", "^", 12, name=3, license=5),
    MemoRule("000505", "tfmemo1", "+", 7, name=3, license=2, name_value=True, license_value=True),
    MemoRule("020058", "tfmemo1", "^", 4, name=3, license=4),
    MemoRule("020060", "tfmemo1", "^", 3, name=1, name_value=True, needs_colon=True),
    MemoRule("020068", "tfmemo1", "^", 3, name=1),
    MemoRule("020137", "tfmemo", ":", 0, name=1, contains_guard=True),
    MemoRule("020255", "tfmemo", "^", 8, name=1, license=3),
]
RULE_MERCHANTS = [r.merchant for r in MEMO_RULES]

# Word that marks a company rather than a person in a name.
COMPANY_WORD = "公司"


def memo_projection(settlement_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The six memo-related fields, trimmed; lines with fewer than 59 fields are rejected.

    Fields are split like Java's ``split``: trailing empty fields are dropped first.
    """
    arr = java_split(F.col("line"), L.SETTLEMENT_SEPARATOR)
    tagged = settlement_lines.withColumn("_f", arr)
    ok = F.size("_f") >= L.MEMO_MIN_FIELDS
    accepted = tagged.filter(ok).select(
        "file_path", "line_no", *[jtrim(F.get(F.col("_f"), i)).alias(n) for n, i in L.MEMO_PROJECTION.items()]
    )
    rejected = tagged.filter(~ok).select(
        "file_path", "line_no", F.lit("missing_fields").alias("reason"), F.size("_f").alias("length"), "line"
    )
    return accepted, rejected


RULE_SCHEMA = (
    "r_merchant string, r_column string, r_sep string, r_regex string, r_min int, r_ni int, r_li int, r_pi int, "
    "r_nv boolean, r_lv boolean, r_colon boolean, r_contains boolean"
)


def rules_table(spark) -> DataFrame:
    """The rule list as an eight-row table (positions -1 when a rule does not read that value)."""
    rows = [
        (r.merchant, r.column, r.separator, split_regex(r.separator), r.min_tokens, r.name,
         -1 if r.license is None else r.license, -1 if r.phone is None else r.phone,
         r.name_value, r.license_value, r.needs_colon, r.contains_guard)
        for r in MEMO_RULES
    ]
    return spark.createDataFrame(rows, RULE_SCHEMA)


def apply_memo_rules(memos: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the merchant rules to projected memos.

    Returns (identities, rejected): identities carry ``rule``, ``name``, ``license`` and
    ``phone`` (a failed guard gives an empty name); rejected rows are those whose rule
    cannot apply (a token or value the rule reads is absent). Rows with an empty
    ``tfmemo1`` or another merchant are absent from both.

    The rules are data: the eight-row rule table is broadcast (its size is fixed by the
    list above) and joined on merchant, so one generic expression reads each row's memo,
    separator and positions from columns.
    """
    scoped = memos.filter(F.col("tfmemo1") != "")
    rules = F.broadcast(rules_table(memos.sparkSession))
    joined = scoped.join(rules, scoped["merchant"] == rules["r_merchant"], "inner")
    memo = F.when(F.col("r_column") == "tfmemo", F.col("tfmemo")).otherwise(F.col("tfmemo1"))
    staged = joined.select("*", memo.alias("_memo")).select(
        "*", java_split(F.col("_memo"), F.col("r_sep"), F.col("r_regex")).alias("_t"))
    t = F.col("_t")

    def tok(idx: str) -> Column:
        return F.when(F.col(idx) >= 0, F.get(t, F.col(idx)))

    picked = staged.select("*", tok("r_ni").alias("_nt"), tok("r_li").alias("_lt"), tok("r_pi").alias("_pt"))
    nt, lt, pt = F.col("_nt"), F.col("_lt"), F.col("_pt")
    valued = picked.select(
        "*",
        F.when(F.col("r_nv"), F.get(java_split(nt, ":"), F.lit(1))).otherwise(nt).alias("_nv_text"),
        F.when(F.col("r_lv"), F.get(java_split(lt, ":"), F.lit(1))).otherwise(lt).alias("_lv_text"),
    )
    name_val, lic_val = F.col("_nv_text"), F.col("_lv_text")
    guard = F.when(F.col("r_contains"), F.instr(F.col("_memo"), F.col("r_sep")) > 0).otherwise(
        (F.size(t) >= F.col("r_min")) & (~F.col("r_colon") | (F.coalesce(F.instr(nt, ":"), F.lit(0)) > 0))
    )
    # A rule cannot apply when a token or a ":" value that it reads is absent.
    broken = (
        nt.isNull()
        | (F.col("r_nv") & name_val.isNull())
        | ((F.col("r_li") >= 0) & lt.isNull())
        | (F.col("r_lv") & lic_val.isNull())
        | ((F.col("r_pi") >= 0) & pt.isNull())
    )
    tagged = valued.select(
        *scoped.columns,
        F.col("merchant").alias("rule"),
        F.when(guard, jtrim(F.coalesce(name_val, F.lit("")))).otherwise(F.lit("")).alias("name"),
        F.when(guard, jtrim(F.coalesce(lic_val, F.lit("")))).otherwise(F.lit("")).alias("license"),
        F.when(guard, jtrim(F.coalesce(pt, F.lit("")))).otherwise(F.lit("")).alias("phone"),
        (guard & broken).alias("_broken"),
    )
    identities = tagged.filter(~F.col("_broken")).drop("_broken")
    rejected = tagged.filter(F.col("_broken")).drop("_broken")
    return identities, rejected


def person_names(identities: DataFrame) -> DataFrame:
    """Keep names of 1 to 4 characters (after trimming) that do not hold the company word."""
    n = jtrim(F.col("name"))
    return identities.filter(F.length(n).between(1, 4) & ~n.contains(COMPANY_WORD))


def extract_identities(settlement_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Settlement lines to person identities (kept) and rows whose rule cannot apply (rejected)."""
    memos, _ = memo_projection(settlement_lines)
    identities, rejected = apply_memo_rules(memos)
    return person_names(identities), rejected


def rejected_per_rule(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy("rule").agg(F.count(F.lit(1)).alias("rejected"))
