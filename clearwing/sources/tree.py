"""A real delivery tree ``<root>/<yyyyMMdd>/<institution>/<file>`` as the tables that the loads read.

The tree is listed with sizes, empty files included, and only files that a job needs are scanned: the chosen
journals and the fee files. A line ends at LF, CR or CR LF. Paths are given below the root, so its own
name plays no part in the choice of files.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwing.sources import delivery as D

class DeliveryTree:
    """The tables ``delivery_files``, ``clearing_lines``, ``dispute_lines``, ``fee_lines`` and ``txn_codes`` of a tree.

    ``days`` limits them to some day folders. ``line_no`` orders the lines of a file; it is no number, but a
    pair of the place where Spark split the file and a count from there on, which needs no second look at the file.
    """

    def __init__(self, spark: SparkSession, root: str, txn_codes: DataFrame, days: Iterable[str] | None = None):
        self.spark, self.txn_codes, self.days = spark, txn_codes, None if days is None else sorted(days)
        path = spark._jvm.org.apache.hadoop.fs.Path(root)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.root = self._files.makeQualified(path).toString().rstrip("/")

    @cached_property
    def delivery_files(self) -> DataFrame:
        """Path, size and time of every file in the day folders. What is listed is one row for each file, as Spark lists them itself."""
        found, many = [], "{" + ",".join(self.days) + "}" if self.days else "[0-9]" * 8
        for status in self._files.globStatus(self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{many}/*/*")) or []:
            if status.isFile():
                found.append((status.getPath().toString()[len(self.root):], status.getLen(), status.getModificationTime()))
        listed = self.spark.createDataFrame(found, "file_path string, size_bytes bigint, modified bigint")
        return listed.select("file_path", "size_bytes", F.timestamp_millis("modified").alias("modified_at"))

    def _lines(self, files: DataFrame) -> DataFrame:
        """``(file_path, line_no, line)`` of all lines of the listed files, with their bytes as delivered."""
        paths = [self.root + r[0] for r in files.select("file_path").distinct().collect()]
        if not paths:
            return self.spark.createDataFrame([], "file_path string, line_no struct<split:bigint,row:bigint>, line string")
        # Spark gives paths with special characters encoded.
        path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
        below = F.regexp_extract(path, f"({D.DELIVERY_PATH})", 1)
        row = F.struct(F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("row"))
        return self.spark.read.text(paths).select(below.alias("file_path"), row.alias("line_no"), F.col("value").alias("line"))

    @cached_property
    def clearing_lines(self) -> DataFrame:
        return self._lines(D.chosen_files(self.delivery_files, "clearing"))

    @cached_property
    def dispute_lines(self) -> DataFrame:
        """As records of undecoded bytes in ``raw``."""
        return self._lines(D.chosen_files(self.delivery_files, "dispute")).select("file_path", "line_no", F.col("line").cast("binary").alias("raw"))

    @cached_property
    def fee_lines(self) -> DataFrame:
        return self._lines(D.fee_files(self.delivery_files))
