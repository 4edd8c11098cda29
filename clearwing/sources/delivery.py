"""The delivery tree ``<root>/<yyyyMMdd>/<institution>/<file>``: folders, file choice and fee pairing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Path pattern of a delivered file: day folder, institution folder, file name.
DELIVERY_PATH = r"/(\d{8})/([^/]+)/([^/]+)$"

# Journal file endings per kind, in order of preference (extended layout first).
JOURNAL_ENDINGS = {
    "clearing": ("ACOMN", "ACOM"),
    "dispute": ("AERRN", "AERR"),
}
FEE_ENDING = "ALFEE"
# Only files whose path carries this marker are journal deliveries.
JOURNAL_MARKER = "IND"


def path_day(path: Column) -> Column:
    return F.regexp_extract(path, DELIVERY_PATH, 1)


def path_institution(path: Column) -> Column:
    return F.regexp_extract(path, DELIVERY_PATH, 2)


def path_file_name(path: Column) -> Column:
    return F.regexp_extract(path, DELIVERY_PATH, 3)


def path_folder(path: Column) -> Column:
    """The folder holding a file: everything before the last ``/``."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def data_source(path: Column) -> Column:
    """Lineage tag ``<institution>_<file name>`` of a delivered journal file."""
    return F.concat(path_institution(path), F.lit("_"), path_file_name(path))


def with_folder_columns(files: DataFrame, path_col: str = "file_path") -> DataFrame:
    p = F.col(path_col)
    return files.withColumn("day", path_day(p)).withColumn("institution", path_institution(p))


def _candidates(files: DataFrame, kind: str) -> DataFrame:
    """Non-empty journal files of one kind with their preference rank (1 = extended layout)."""
    preferred, fallback = JOURNAL_ENDINGS[kind]
    name = path_file_name(F.col("file_path"))
    rank = F.when(name.endswith(preferred), F.lit(1)).when(name.endswith(fallback), F.lit(2))
    return (
        files.filter((F.col("size_bytes") > 0) & F.col("file_path").contains(JOURNAL_MARKER))
        .select("file_path", "day", "institution", rank.alias("pref"))
        .filter(F.col("pref").isNotNull())
    )


def select_delivery_files(delivery_files: DataFrame, kinds=("clearing", "dispute")) -> DataFrame:
    """Per folder and kind, the journal files to load, and folders that delivered neither layout.

    A folder takes its non-empty extended-layout files; only when it has none, its short-layout
    files. Folders with some file but no chosen file of a kind get one ``missing`` row with an
    empty path. Columns: kind, day, institution, file_path, status.
    """
    files = with_folder_columns(delivery_files.select("file_path", "size_bytes")).filter(F.col("day") != "")
    folders = files.select("day", "institution").distinct()
    parts = []
    for kind in kinds:
        cand = _candidates(files, kind)
        best = Window.partitionBy("day", "institution")
        chosen = (
            cand.withColumn("best", F.min("pref").over(best))
            .filter(F.col("pref") == F.col("best"))
            .select(F.lit(kind).alias("kind"), "day", "institution", "file_path", F.lit("chosen").alias("status"))
        )
        missing = folders.join(chosen.select("day", "institution").distinct(), ["day", "institution"], "left_anti").select(
            F.lit(kind).alias("kind"), "day", "institution", F.lit("").alias("file_path"), F.lit("missing").alias("status")
        )
        parts.append(chosen.unionByName(missing))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def chosen_files(delivery_files: DataFrame, kind: str, day: str | None = None) -> DataFrame:
    """``(file_path, day, institution)`` of the chosen journal files of one kind, optionally one day."""
    files = delivery_files
    if day is not None:
        files = files.filter(F.col("file_path").contains(f"/{day}/"))
    chosen = select_delivery_files(files, kinds=(kind,)).filter(F.col("status") == "chosen")
    if day is not None:
        chosen = chosen.filter(F.col("day") == day)
    return chosen.select("file_path", "day", "institution")


def fee_files(delivery_files: DataFrame) -> DataFrame:
    """Non-empty brand-fee files (``…ALFEE``) with their folder; no path marker is required."""
    files = with_folder_columns(delivery_files.select("file_path", "size_bytes"))
    return files.filter((F.col("size_bytes") > 0) & path_file_name(F.col("file_path")).endswith(FEE_ENDING)).select(
        "file_path", "day", "institution"
    )


def pair_fee_files(delivery_files: DataFrame) -> DataFrame:
    """Each chosen clearing journal with every brand-fee file of its folder (null when there is none)."""
    journals = chosen_files(delivery_files, "clearing").select(F.col("file_path").alias("journal_path"), "day", "institution")
    fees = fee_files(delivery_files).select(F.col("file_path").alias("fee_path"), "day", "institution")
    return journals.join(fees, ["day", "institution"], "left").select("journal_path", "fee_path")


# DuckDB statements of the file choice above, over the delivered listing ``delivery_files``.
DELIVERY_FOLDERS_CTE = r"""
files AS (
  SELECT file_path, size_bytes,
         regexp_extract(file_path, '/(\d{8})/([^/]+)/([^/]+)$', 1) AS day,
         regexp_extract(file_path, '/(\d{8})/([^/]+)/([^/]+)$', 2) AS institution,
         regexp_extract(file_path, '/(\d{8})/([^/]+)/([^/]+)$', 3) AS fname
  FROM delivery_files
),
kinds(kind, preferred, fallback) AS (VALUES ('clearing', 'ACOMN', 'ACOM'), ('dispute', 'AERRN', 'AERR')),
cand AS (
  SELECT k.kind, f.day, f.institution, f.file_path,
         CASE WHEN suffix(f.fname, k.preferred) THEN 1 WHEN suffix(f.fname, k.fallback) THEN 2 END AS pref
  FROM files f CROSS JOIN kinds k
  WHERE f.size_bytes > 0 AND contains(f.file_path, 'IND') AND f.day <> ''
),
chosen AS (
  SELECT kind, day, institution, file_path FROM cand WHERE pref IS NOT NULL
  QUALIFY pref = min(pref) OVER (PARTITION BY kind, day, institution)
)
"""

SELECT_DELIVERY_FILES_SQL = "WITH " + DELIVERY_FOLDERS_CTE + r"""
SELECT kind, day, institution, file_path, 'chosen' AS status FROM chosen
UNION ALL
SELECT k.kind, fo.day, fo.institution, '' AS file_path, 'missing' AS status
FROM (SELECT DISTINCT day, institution FROM files WHERE day <> '') fo CROSS JOIN kinds k
WHERE NOT EXISTS (SELECT 1 FROM chosen c WHERE c.kind = k.kind AND c.day = fo.day AND c.institution = fo.institution)
"""

PAIR_FEE_FILES_SQL = "WITH " + DELIVERY_FOLDERS_CTE + r"""
SELECT c.file_path AS journal_path, f.file_path AS fee_path
FROM chosen c
LEFT JOIN (SELECT file_path, day, institution FROM files WHERE size_bytes > 0 AND suffix(fname, 'ALFEE')) f
  ON c.day = f.day AND c.institution = f.institution
WHERE c.kind = 'clearing'
"""
