"""Settlement export: the 109-field dump typed, defaulted, protected, enriched and keyed by day.

All five lookups are left joins to snapshot tables. The wide row is built in a few ``select`` calls rather than chained ``withColumn``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwing.functions import layouts as L
from clearwing.functions.protect import encrypt_compat, mask_account, with_cipher_key
from clearwing.functions.times import date_time_to_epoch_ms, date_to_epoch_ms
from clearwing.operators.decode import Decoded, decode_settlement
from clearwing.operators.lookups import settlement_dimension
from clearwing.sinks.keyed_store import keep_latest, upsert_keyed
from clearwing.sources.tables import Tables

# Key of the compatible cipher; deployments pass their own.
DEFAULT_KEY = "0123456789abcdef"

# (output column, key field, dimension, value column) of the five settlement lookups.
SETTLEMENT_LOOKUPS = [
    ("term_district_name", "tfdistcode", "areainfo", "name"),
    ("payer_card_bankname", "tfbncode", "bankinfo", "name"),
    ("bill_name", "tfmccode", "merinfo", "name"),
    ("sett_ins_name", "tffwdinsid", "settinfo", "name"),
    ("department", "tfmccode", "settinfo", "department"),
]


def is_missing(col: Column) -> Column:
    """Null, ``""`` and the exact text ``null`` are missing; whitespace is not."""
    return col.isNull() | (col == "") | (col == "null")


def default_number(col: Column) -> Column:
    """0 when missing, else the number the text spells (null when it spells none)."""
    return F.when(is_missing(col), F.lit(0.0)).otherwise(col.try_cast("double"))


def number_invalid(col: Column) -> Column:
    return ~is_missing(col) & col.try_cast("double").isNull()


def default_zero_text(col: Column) -> Column:
    return F.when(is_missing(col), F.lit("0")).otherwise(col)


def defaulted_values(decoded: DataFrame) -> DataFrame:
    """Numeric fields defaulted to 0 and the two remark fields to ``"0"``; ``invalid`` flags non-numbers."""
    invalid = F.lit(False)
    for n in L.SETTLEMENT_DOUBLE_FIELDS:
        invalid = invalid | number_invalid(F.col(n))
    return decoded.select(
        "file_path", "line_no",
        *[default_number(F.col(n)).alias(n) for n in L.SETTLEMENT_DOUBLE_FIELDS],
        *[default_zero_text(F.col(n)).alias(n) for n in L.SETTLEMENT_ZERO_TEXT_FIELDS],
        invalid.alias("invalid"),
    )


def masked_accounts(decoded: DataFrame) -> DataFrame:
    return decoded.select("file_path", "line_no", *[mask_account(F.col(n)).alias(n) for n in L.SETTLEMENT_MASKED_FIELDS])


def encrypted_columns(decoded: DataFrame, key: str = DEFAULT_KEY) -> DataFrame:
    return with_cipher_key(decoded, key).select(
        "file_path", "line_no",
        *[encrypt_compat(F.col(src), F.col("cipher_key")).alias(out) for out, src in L.SETTLEMENT_ENCRYPTED_FIELDS.items()],
    )


def normalized_times(decoded: DataFrame, zone: str = "UTC") -> DataFrame:
    return decoded.select(
        "file_path", "line_no",
        date_to_epoch_ms(F.col("tfacctdt"), zone).alias("tfacctdt"),
        date_time_to_epoch_ms(F.col("tfdate"), zone).alias("tfdate"),
    )


def enrich(decoded: DataFrame, settle_dims: DataFrame) -> DataFrame:
    """Add district, bank, merchant, settlement-institution and department names; ``""`` on any miss."""
    out = decoded
    for i, (col_name, key_field, dim, value_col) in enumerate(SETTLEMENT_LOOKUPS):
        dim_df = (
            settlement_dimension(settle_dims, dim, value_col).select(
                F.col("code").alias(f"_k{i}"), F.col("value").alias(f"_v{i}")
            )
        )
        out = out.join(dim_df, (out[key_field] == dim_df[f"_k{i}"]) & (out[key_field] != ""), "left")
        out = out.withColumn(col_name, F.coalesce(F.col(f"_v{i}"), F.lit(""))).drop(f"_k{i}", f"_v{i}")
    return out


def enriched_names(t: Tables) -> DataFrame:
    dec = decode_settlement(t.settlement_lines).accepted.select("file_path", "line_no", "tfdistcode", "tfbncode",
                                                                 "tfmccode", "tffwdinsid")
    return enrich(dec, t.settle_dims).select("file_path", "line_no", *[c for c, *_ in SETTLEMENT_LOOKUPS])


def settlement_id(decoded: DataFrame) -> Column:
    return F.concat_ws("_", F.col("tftxcode"), F.col("tfmccode"))


def term_id(col: Column) -> Column:
    """First 8 characters of the terminal id, ``""`` when missing."""
    return F.when(is_missing(col), F.lit("")).otherwise(F.substring(col, 1, 8))


def export_settlement_records(t: Tables, key: str = DEFAULT_KEY, zone: str = "UTC") -> Decoded:
    """Settlement rows as stored: one per (esday, id), with 117 stored fields and routing columns.

    Rows whose account date is missing or impossible, or whose numeric fields spell no
    number, are quarantined with a reason.
    """
    decoded = decode_settlement(t.settlement_lines, keep=("file_path", "line_no", "line"))
    dec = decoded.accepted
    esday = F.regexp_replace(F.substring(F.col("tfacctdt"), 1, 10), "-", "")
    acct_ms = date_to_epoch_ms(F.col("tfacctdt"), zone)
    invalid = F.lit(False)
    for n in L.SETTLEMENT_DOUBLE_FIELDS:
        invalid = invalid | number_invalid(F.col(n))
    reason = F.when(acct_ms.isNull(), F.lit("bad_account_date")).when(invalid, F.lit("bad_number"))
    tagged = dec.withColumn("_reason", reason)
    encrypted = {src: out for out, src in L.SETTLEMENT_ENCRYPTED_FIELDS.items()}
    body = []
    for n in L.SETTLEMENT_FIELDS:
        c = F.col(n)
        if n in L.SETTLEMENT_DOUBLE_FIELDS:
            body.append(default_number(c).alias(n))
        elif n in L.SETTLEMENT_ZERO_TEXT_FIELDS:
            body.append(default_zero_text(c).alias(n))
        elif n == "tfacctdt":
            body.append(acct_ms.alias(n))
        elif n == "tfdate":
            body.append(date_time_to_epoch_ms(c, zone).alias(n))
        elif n in L.SETTLEMENT_MASKED_FIELDS:
            body.append(mask_account(c).alias(n))
        elif n in encrypted and encrypted[n] == n:
            body.append(encrypt_compat(c, F.col("cipher_key")).alias(n))
        else:
            body.append(c)
    accepted = with_cipher_key(tagged.filter(F.col("_reason").isNull()), key).select(
        "file_path", "line_no",
        esday.alias("esday"),
        settlement_id(dec).alias("id"),
        *body,
        encrypt_compat(F.col("tfcardno"), F.col("cipher_key")).alias("encrypt_payer_card_no"),
        F.lit("sett").alias("comefrom"),
        term_id(F.col("tftermid")).alias("ybs_term_id"),
    )
    # Lookups key on the raw merchant, bank, institution and district codes, which stay in clear.
    accepted = enrich(accepted, t.settle_dims)
    accepted = keep_latest(accepted, ["esday", "id"], ["file_path", "line_no"])
    accepted = accepted.withColumn("month", F.substring("esday", 1, 6)).withColumn("day", F.col("esday"))
    rejected = tagged.filter(F.col("_reason").isNotNull()).select(
        "file_path", "line_no", F.col("_reason").alias("reason"), F.lit(None).cast("int").alias("length"),
        "line",
    )
    return Decoded(accepted, decoded.rejected.unionByName(rejected))


def export_settlement_day_store(spark: SparkSession, base_dir: str, store: str) -> list[str]:
    """Store the export keyed by (day, id), partitioned by month and day."""
    rows = export_settlement_records(Tables(spark, base_dir)).accepted.withColumnRenamed("file_path", "src_file") \
        .withColumnRenamed("line_no", "src_line")
    return upsert_keyed(spark, rows, store)


def totals_by_department(t: Tables) -> DataFrame:
    rows = export_settlement_records(t).accepted
    return rows.groupBy("esday", "department").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("tftxmony").alias("tftxmony_total"),
        F.sum("tfcharge").alias("tfcharge_total"),
        F.sum("tfrlmony").alias("tfrlmony_total"),
    )


# DuckDB statements of the settlement column jobs, over ``settlement_lines`` and ``settle_dims``.
SETTLEMENT_FIELDS_CTE = r"""
s AS (SELECT file_path, line_no, string_split(line, '衚') AS f FROM settlement_lines
      WHERE len(string_split(line, '衚')) >= 109)
"""

MASK_ACCOUNTS_SQL = "WITH " + SETTLEMENT_FIELDS_CTE + r"""
SELECT file_path, line_no, CASE WHEN length(a) <= 1 THEN a WHEN length(a) = 2 THEN '*****' WHEN length(a) <= 9 THEN left(a, 2) || '*****' || right(a, 2) ELSE left(a, 6) || '*****' || right(a, 4) END AS tfcardno, CASE WHEN length(b) <= 1 THEN b WHEN length(b) = 2 THEN '*****' WHEN length(b) <= 9 THEN left(b, 2) || '*****' || right(b, 2) ELSE left(b, 6) || '*****' || right(b, 4) END AS tfmainat, CASE WHEN length(c) <= 1 THEN c WHEN length(c) = 2 THEN '*****' WHEN length(c) <= 9 THEN left(c, 2) || '*****' || right(c, 2) ELSE left(c, 6) || '*****' || right(c, 4) END AS tftranno
FROM (SELECT file_path, line_no, f[17] AS a, f[18] AS b, f[34] AS c FROM s)
"""

ENRICH_SETTLEMENT_SQL = "WITH " + SETTLEMENT_FIELDS_CTE + r""",
d AS (SELECT DISTINCT dim_name, code, name, department FROM settle_dims)
SELECT s.file_path, s.line_no,
       COALESCE(a.name, '') AS term_district_name,
       COALESCE(b.name, '') AS payer_card_bankname,
       COALESCE(m.name, '') AS bill_name,
       COALESCE(i.name, '') AS sett_ins_name,
       COALESCE(p.department, '') AS department
FROM s
LEFT JOIN d a ON a.dim_name = 'areainfo' AND a.code = s.f[94] AND s.f[94] <> ''
LEFT JOIN d b ON b.dim_name = 'bankinfo' AND b.code = s.f[12] AND s.f[12] <> ''
LEFT JOIN d m ON m.dim_name = 'merinfo' AND m.code = s.f[10] AND s.f[10] <> ''
LEFT JOIN d i ON i.dim_name = 'settinfo' AND i.code = s.f[36] AND s.f[36] <> ''
LEFT JOIN d p ON p.dim_name = 'settinfo' AND p.code = s.f[10] AND s.f[10] <> ''
"""
