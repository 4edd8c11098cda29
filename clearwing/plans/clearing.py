"""Daily clearing load: chosen journal files to day-keyed records with signed amounts, codes and brand fees.

Plan shape: journal lines are joined to the listing of chosen files and decoded in one
projection; transaction codes and brand fees are left joins, the latter on (folder, id), since
fee files grow with the facts; repeated ids are resolved by one shuffle on (day, id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearwing.functions import layouts as L
from clearwing.functions.money import amount
from clearwing.functions.text import slice_text
from clearwing.operators.decode import (
    CLEARING_COLUMNS,
    Decoded,
    clearing_record_id,
    decode_brand_fee,
    decode_clearing,
)
from clearwing.operators.lookups import join_brand_fee, join_txn_code, latest_fee_per_folder
from clearwing.sinks.keyed_store import keep_latest
from clearwing.sources import delivery as D
from clearwing.sources.delivery import DELIVERY_FOLDERS_CTE
from clearwing.sources.tables import Tables

STORE_COLUMNS = [
    "day", "institution", "id", *CLEARING_COLUMNS,
    "data_source", "alfee", "tran_code_desc", "tran_code", "tran_code_matched",
]


def selected_journal_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of the chosen files, tagged with their delivery day and institution."""
    return lines.join(files, "file_path", "inner")


def folder_fees(fee_lines: DataFrame, delivery_files: DataFrame, days: list[str] | None = None) -> DataFrame:
    """Per (day, institution, id), the fee of the last same-id line of the folder's non-empty fee files."""
    files = D.fee_files(delivery_files)
    if days is not None:
        files = files.filter(F.col("day").isin(days))
    fees = decode_brand_fee(fee_lines.join(files, "file_path", "inner")).accepted
    fees = fees.join(files.select("file_path", "day", "institution"), "file_path")
    return latest_fee_per_folder(fees, ["day", "institution"])


def clearing_records(t: Tables, day: str | None = None) -> Decoded:
    """The rows the clearing load stores (one per (day, id)) and the lines it quarantines.

    ``day`` limits the load to one delivery day; None loads every day.
    """
    files = D.chosen_files(t.delivery_files, "clearing", day)
    lines = t.clearing_lines
    if day is not None:
        # Reaches the scan as a pushed filter, so a one-day load skips other days' rows early.
        lines = lines.filter(F.col("file_path").contains(f"/{day}/"))
    return clearing_rows(t, selected_journal_lines(lines, files), None if day is None else [day])


def clearing_rows(t: Tables, lines: DataFrame, days: list[str] | None = None) -> Decoded:
    """Stored rows and rejects of chosen journal lines, which carry their delivery day and institution.

    ``days`` may name the days of all lines, so that only their fee files are read.
    """
    decoded = decode_clearing(
        lines, keep=("file_path", "line_no", "day", "institution"), require_processing_code=True, with_id=True
    )
    # The amount before the transaction code's factor stays, so codes can be corrected later.
    rows = join_txn_code(decoded.accepted.withColumn("src_amount", F.col("amt_trans")), t.txn_codes)
    rows = join_brand_fee(rows, folder_fees(t.fee_lines, t.delivery_files, days), ["day", "institution"])
    rows = rows.withColumn("data_source", D.data_source(F.col("file_path")))
    rows = keep_latest(rows, ["day", "id"], ["file_path", "line_no"])
    stored = rows.select(
        *STORE_COLUMNS,
        F.substring("day", 1, 6).alias("month"),
        F.col("file_path").alias("src_file"),
        F.col("line_no").alias("src_line"),
        "src_amount",
    )
    return Decoded(stored, decoded.rejected, decoded.tagged)


def load_clearing_rows(t: Tables) -> DataFrame:
    """Stored clearing rows over every delivery day, without the store's bookkeeping columns."""
    return clearing_records(t).accepted.select(*STORE_COLUMNS)


# ---------------------------------------------------------------- component queries


def decode_clearing_lines(t: Tables) -> Decoded:
    return decode_clearing(t.clearing_lines)


def txn_code_rows(t: Tables) -> DataFrame:
    """Decoded lines with a processing code of 2+ characters, signed by the code table."""
    dec = decode_clearing(t.clearing_lines, require_processing_code=True).accepted
    joined = join_txn_code(dec.select("file_path", "line_no", "amt_trans", "message_type", "processing_code",
                                      "pos_cond_code"), t.txn_codes, signed_col="signed_amount")
    return joined.select(
        "file_path", "line_no", "tran_code_desc", "tran_code", "signed_amount",
        F.col("tran_code_matched").alias("matched"),
    )


def brand_fee_rows(t: Tables) -> DataFrame:
    """Every decoded clearing line with the brand fee of its folder's fee files (0 on a miss)."""
    dec = decode_clearing(t.clearing_lines, with_id=True).accepted.select("file_path", "line_no", "id")
    dec = dec.withColumn("folder", D.path_folder(F.col("file_path")))
    fees = decode_brand_fee(t.fee_lines.filter(D.path_file_name(F.col("file_path")).endswith(D.FEE_ENDING))).accepted
    fees = fees.withColumn("folder", D.path_folder(F.col("file_path")))
    return join_brand_fee(dec, latest_fee_per_folder(fees, ["folder"]), ["folder"]).select(
        "file_path", "line_no", "id", "alfee"
    )


def normalized_amounts(t: Tables) -> DataFrame:
    """Money slices of every clearing line of an accepted width, typed; non-numeric plain text flags ``invalid``."""
    line = F.col("line")
    width = F.length(line)
    rows = t.clearing_lines.filter(width.isin(L.CLEARING_SHORT_WIDTH, L.CLEARING_EXTENDED_WIDTH))
    money = [(n, s, e, k) for n, s, e, k, _ in L.CLEARING_FIELDS if k in ("plain", "digits")]
    cols = [amount(slice_text(line, s, e), k).alias(n) for n, s, e, k in money]
    out = rows.select("file_path", "line_no", *cols)
    plain = [n for n, _, _, k in money if k == "plain"]
    invalid = F.lit(False)
    for n in plain:
        invalid = invalid | F.col(n).isNull()
    order = ["amt_trans", "f95", "amt_trans_fee", "recycle_fee", "pay_fee", "transfer_sett_fee", "installment_pay_fee"]
    return out.select("file_path", "line_no", *order, invalid.alias("invalid"))


def clearing_keys(lines: DataFrame) -> DataFrame:
    """Record ids of clearing lines of an accepted width."""
    width = F.length(F.col("line"))
    return lines.filter(width.isin(L.CLEARING_SHORT_WIDTH, L.CLEARING_EXTENDED_WIDTH)).select(
        "file_path", "line_no", clearing_record_id(F.col("line")).alias("id"), "line"
    )


def duplicate_ids(t: Tables) -> DataFrame:
    """Clearing ids occurring on two or more decoded lines, within or across files and days.

    Grouping is by id with partial aggregation; a repeated id is a small group, so no hot key forms.
    """
    dec = decode_clearing(t.clearing_lines, keep=("file_path", "line_no", "line"), with_id=True).accepted
    return (
        dec.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("file_path").alias("files"),
            (F.min("line") == F.max("line")).alias("identical"),
        )
        .filter(F.col("copies") >= 2)
    )


def unmatched_fees(t: Tables) -> DataFrame:
    """Brand-fee records of non-empty fee files whose id matches no chosen clearing line of the same folder."""
    files = D.fee_files(t.delivery_files)
    fees = decode_brand_fee(t.fee_lines.join(files.select("file_path"), "file_path")).accepted
    fees = fees.groupBy("file_path", "id").agg(F.max_by("alfee", "line_no").alias("alfee"))
    fees = fees.withColumn("folder", D.path_folder(F.col("file_path")))
    chosen = D.chosen_files(t.delivery_files, "clearing").select("file_path")
    ids = clearing_keys(selected_journal_lines(t.clearing_lines, chosen)).select(
        D.path_folder(F.col("file_path")).alias("folder"), "id"
    )
    return fees.join(ids, ["folder", "id"], "left_anti").select("file_path", "id", "alfee")


DECODE_BRAND_FEE_SQL = r"""
SELECT file_path, id, arg_max(alfee, line_no) AS alfee
FROM (SELECT file_path, line_no, regexp_replace(substring(line, 42, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(substring(line, 117, 6), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(substring(line, 124, 10), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(substring(line, 135, 19), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(substring(line, 294, 12), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(substring(line, 265, 15), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS id,
             CAST(COALESCE(TRY_CAST(NULLIF(regexp_replace(substring(line, 320, 12), '[^0-9]', '', 'g'), '')
                  AS DECIMAL(38,0)), 0) * 0.01 AS DECIMAL(15,2)) AS alfee
      FROM fee_lines WHERE length(line) >= 331)
GROUP BY file_path, id
"""

DUPLICATE_CLEARING_IDS_SQL = r"""
SELECT id, count(*) AS copies, count(DISTINCT file_path) AS files, min(line) = max(line) AS identical
FROM (SELECT file_path, line, regexp_replace(substring(line, 1, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(substring(line, 25, 6), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(substring(line, 32, 10), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(substring(line, 43, 19), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(substring(line, 63, 12), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(substring(line, 128, 15), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS id FROM clearing_lines
      WHERE length(line) IN (299, 500) AND TRY_CAST(regexp_replace(substring(line, 63, 12), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) IS NOT NULL AND TRY_CAST(regexp_replace(substring(line, 76, 12), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) IS NOT NULL AND TRY_CAST(regexp_replace(substring(line, 89, 12), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,6)) IS NOT NULL)
GROUP BY id HAVING count(*) >= 2
"""

UNMATCHED_BRAND_FEES_SQL = "WITH " + DELIVERY_FOLDERS_CTE + r""",
fees AS (
  SELECT l.file_path, regexp_extract(l.file_path, '^(.*)/[^/]*$', 1) AS folder, regexp_replace(substring(line, 42, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(substring(line, 117, 6), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(substring(line, 124, 10), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(substring(line, 135, 19), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(substring(line, 294, 12), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(substring(line, 265, 15), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS id,
         CAST(COALESCE(TRY_CAST(NULLIF(regexp_replace(substring(line, 320, 12), '[^0-9]', '', 'g'), '')
              AS DECIMAL(38,0)), 0) * 0.01 AS DECIMAL(15,2)) AS alfee, l.line_no
  FROM fee_lines l JOIN files f ON l.file_path = f.file_path
  WHERE f.size_bytes > 0 AND suffix(f.fname, 'ALFEE') AND length(l.line) >= 331
),
latest AS (SELECT file_path, folder, id, arg_max(alfee, line_no) AS alfee FROM fees GROUP BY 1, 2, 3),
ids AS (
  SELECT DISTINCT regexp_extract(l.file_path, '^(.*)/[^/]*$', 1) AS folder, regexp_replace(substring(line, 1, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(substring(line, 25, 6), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(substring(line, 32, 10), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(substring(line, 43, 19), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(substring(line, 63, 12), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || '_' || regexp_replace(substring(line, 128, 15), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS id
  FROM clearing_lines l JOIN chosen c ON c.kind = 'clearing' AND l.file_path = c.file_path
  WHERE length(l.line) IN (299, 500)
)
SELECT file_path, id, alfee FROM latest
WHERE NOT EXISTS (SELECT 1 FROM ids WHERE ids.folder = latest.folder AND ids.id = latest.id)
"""
