"""Decoding delivered records into typed columns, with rejected records kept apart.

Every decoder is one projection of native slice expressions, so Catalyst prunes the
fields a job never reads and keeps the work inside generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearwing.functions import layouts as L
from clearwing.functions.money import amount
from clearwing.functions.text import jtrim, slice_bytes, slice_text
from clearwing.session import enable_legacy_charsets

REJECT_COLUMNS = ["file_path", "line_no", "reason", "length", "line"]


@dataclass
class Decoded:
    """Accepted rows and rejected rows (``reason``, ``length`` and raw text) of one decode.

    ``tagged`` holds both, with the reason of a reject in ``_reason``, for counts in one pass.
    """

    accepted: DataFrame
    rejected: DataFrame
    tagged: DataFrame | None = None


# ---------------------------------------------------------------- clearing


def clearing_layout(line: Column) -> Column:
    width = F.length(line)
    return (
        F.when(width == L.CLEARING_EXTENDED_WIDTH, F.lit("extended"))
        .when(width == L.CLEARING_SHORT_WIDTH, F.lit("short"))
    )


def clearing_record_id(line: Column) -> Column:
    """``_``-joined id of a clearing record from trimmed raw text (amount keeps leading zeros)."""
    return F.concat_ws("_", *[jtrim(slice_text(line, s, e)) for _, s, e in L.CLEARING_ID_PARTS])


def decode_clearing(lines: DataFrame, keep=("file_path", "line_no"), require_processing_code: bool = False,
                    with_id: bool = False) -> Decoded:
    """Decode clearing lines of both widths; others, and lines whose plain money is not numeric, are rejected.

    ``keep`` names input columns carried through to accepted rows; ``with_id`` adds the record id.
    Each slice is cut and trimmed once; types, the id and the reject reason read those texts.
    """
    line = F.col("line")
    texts = [jtrim(slice_text(line, s, e)).alias(f"_x_{n}") for n, s, e, *_ in L.CLEARING_FIELDS]
    staged = lines.select(*[F.col(c) for c in keep if c != "line"], "line", clearing_layout(line).alias("layout"), *texts)
    extended = F.col("layout") == "extended"
    typed = []
    for name, _, _, kind, layout in L.CLEARING_FIELDS:
        x = F.col(f"_x_{name}")
        value = x if kind == "text" else amount(x, kind)
        if layout == "extended":
            value = F.when(extended, value).otherwise(F.lit(""))
        typed.append(value.alias(name))
    ident = [F.concat_ws("_", *[F.col(f"_x_{n}") for n in ID_FIELDS]).alias("id")] if with_id else []
    decoded = staged.select(*[F.col(c) for c in keep if c != "line"], "line", "layout", *ident, *typed)
    amounts_ok = F.lit(True)
    for n in [n for n, _, _, k, _ in L.CLEARING_FIELDS if k == "plain"]:
        amounts_ok = amounts_ok & F.col(n).isNotNull()
    reason = F.when(F.col("layout").isNull(), F.lit("bad_length")).when(~amounts_ok, F.lit("bad_amount"))
    if require_processing_code:
        reason = reason.when(F.length("processing_code") < 2, F.lit("bad_processing_code"))
    tagged = decoded.withColumn("_reason", reason)
    accepted = tagged.filter(F.col("_reason").isNull()).select(
        *[F.col(c) for c in keep], "layout", *([F.col("id")] if with_id else []),
        *[F.col(n) for n, *_ in L.CLEARING_FIELDS]
    )
    rejected = tagged.filter(F.col("_reason").isNotNull()).select(
        "file_path", "line_no", F.col("_reason").alias("reason"), F.length(line).alias("length"), "line"
    )
    return Decoded(accepted, rejected, tagged)


# Decoded fields whose trimmed raw text forms the clearing record id, in id order (the amount keeps its zeros).
ID_FIELDS = ["acq_inst_id_code", "sys_trace_audit_num", "transmsn_date_time", "primary_acct_num", "amt_trans",
             "card_accptr_id"]


CLEARING_COLUMNS = [name for name, *_ in L.CLEARING_FIELDS]

# ---------------------------------------------------------------- brand fee


def fee_record_id(line: Column) -> Column:
    return F.concat_ws("_", *[jtrim(slice_text(line, s, e)) for _, s, e in L.FEE_ID_PARTS])


def decode_brand_fee(fee_lines: DataFrame) -> Decoded:
    """Brand-fee lines to ``(file_path, line_no, id, alfee)``; lines under 331 characters are rejected."""
    line = F.col("line")
    ok = F.length(line) >= L.FEE_MIN_WIDTH
    s, e = L.FEE_AMOUNT_SLICE
    accepted = fee_lines.filter(ok).select(
        "file_path", "line_no", fee_record_id(line).alias("id"), amount(slice_text(line, s, e), "digits").alias("alfee")
    )
    rejected = fee_lines.filter(~ok).select(
        "file_path", "line_no", F.lit("short_line").alias("reason"), F.length(line).alias("length"), "line"
    )
    return Decoded(accepted, rejected)


# ---------------------------------------------------------------- disputes


def dispute_layout(raw: Column) -> Column:
    width = F.octet_length(raw)
    return (
        F.when(width == L.DISPUTE_EXTENDED_WIDTH, F.lit("extended"))
        .when(width == L.DISPUTE_SHORT_WIDTH, F.lit("short"))
    )


def _gbk(raw: Column, start: int, end: int) -> Column:
    return jtrim(F.decode(slice_bytes(raw, start, end), "GBK"))


def dispute_record_id(raw: Column) -> Column:
    """``aerr_<flag>_<acquirer>_<trace>_<time>_<card>_<raw amount>``; extended records use ``aerrn``
    and add the merchant id."""
    parts = [_gbk(raw, s, e) for s, e in [(0, 3), (4, 15), (28, 34), (35, 45), (46, 65), (66, 78)]]
    extended = F.octet_length(raw) == L.DISPUTE_EXTENDED_WIDTH
    short_id = F.concat_ws("_", F.lit("aerr"), *parts)
    long_id = F.concat_ws("_", F.lit("aerrn"), *parts, _gbk(raw, 355, 370))
    return F.when(extended, long_id).otherwise(short_id)


# Decoded dispute fields whose trimmed raw text forms the record id, in id order.
DISPUTE_ID_FIELDS = ["right_err_flag", "acq_inst_id_code", "sys_trace_audit_num", "transmsn_date_time",
                     "primary_acct_num", "amt_trans"]


def decode_dispute(dispute_lines: DataFrame, keep=("file_path", "line_no"), with_id: bool = False) -> Decoded:
    """Decode GBK dispute records of 354 or 545 bytes by byte offsets; others are rejected.

    Each byte slice is decoded and trimmed once; types, the id and the reject reason read
    those texts.
    """
    enable_legacy_charsets(dispute_lines.sparkSession)
    raw = F.col("raw")
    texts = [_gbk(raw, s, e).alias(f"_x_{n}") for n, s, e, *_ in L.DISPUTE_FIELDS]
    staged = dispute_lines.select(*[F.col(c) for c in keep if c != "raw"], "raw", dispute_layout(raw).alias("layout"),
                                  *texts)
    extended = F.col("layout") == "extended"
    typed = []
    for name, _, _, kind, layout in L.DISPUTE_FIELDS:
        x = F.col(f"_x_{name}")
        value = x if kind == "text" else amount(x, kind)
        if layout == "extended":
            value = F.when(extended, value).otherwise(F.lit(""))
        typed.append(value.alias(name))
    parts = [F.col(f"_x_{n}") for n in DISPUTE_ID_FIELDS]
    ident = [F.when(extended, F.concat_ws("_", F.lit("aerrn"), *parts, F.col("_x_card_accptr_id")))
             .otherwise(F.concat_ws("_", F.lit("aerr"), *parts)).alias("id")] if with_id else []
    decoded = staged.select(*[F.col(c) for c in keep if c != "raw"], "raw", "layout", *ident, *typed)
    ok = F.lit(True)
    for n in [n for n, _, _, k, _ in L.DISPUTE_FIELDS if k == "plain"]:
        ok = ok & F.col(n).isNotNull()
    reason = F.when(F.col("layout").isNull(), F.lit("bad_length")).when(~ok, F.lit("bad_amount"))
    tagged = decoded.withColumn("_reason", reason)
    accepted = tagged.filter(F.col("_reason").isNull()).select(
        *[F.col(c) for c in keep], "layout", *([F.col("id")] if with_id else []),
        *[F.col(n) for n, *_ in L.DISPUTE_FIELDS]
    )
    rejected = tagged.filter(F.col("_reason").isNotNull()).select(
        "file_path", "line_no", F.col("_reason").alias("reason"), F.octet_length(raw).alias("length"),
        F.hex(raw).alias("line"),
    )
    return Decoded(accepted, rejected, tagged)


DISPUTE_COLUMNS = [name for name, *_ in L.DISPUTE_FIELDS]

# ---------------------------------------------------------------- settlement


def settlement_fields(line: Column) -> Column:
    """All separator-delimited fields of a settlement line, trailing empty ones kept."""
    return F.split(line, L.SETTLEMENT_SEPARATOR, -1)


def decode_settlement(settlement_lines: DataFrame, keep=("file_path", "line_no")) -> Decoded:
    """Name each of the 109 untrimmed settlement fields; lines with fewer fields are rejected.

    Lines whose last fields are present but empty are accepted. The line is split once;
    the named fields leave through a one-row generator, so filters that later jobs place on
    them (reject reasons, dates) cannot be pushed back onto the split and repeat it per field.
    """
    arr = F.col("_f")
    staged = settlement_lines.select(*[F.col(c) for c in keep if c != "line"], "line", settlement_fields(F.col("line")).alias("_f"))
    fields = F.struct(*[F.get(arr, i).alias(n) for i, n in enumerate(L.SETTLEMENT_FIELDS)], F.size(arr).alias("_n"))
    named = staged.select(*[F.col(c) for c in keep if c != "line"], "line", F.inline(F.array(fields)))
    ok = F.col("_n") >= L.SETTLEMENT_FIELD_COUNT
    accepted = named.filter(ok).select(*[F.col(c) for c in keep], *L.SETTLEMENT_FIELDS)
    rejected = named.filter(~ok).select(
        "file_path", "line_no", F.lit("missing_fields").alias("reason"), F.col("_n").alias("length"), "line"
    )
    return Decoded(accepted, rejected)
