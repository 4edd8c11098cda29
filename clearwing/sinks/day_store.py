"""Tables stored by day, of which each day is replaced as a whole and at once.

New rows are written to a version folder of their own, partitioned by month and day, where no reader looks
yet. A commit record then names, for every day, the version that holds it. Records are numbered, and the
highest one counts; it appears by a rename, so a reader sees the days of before or those of after, and a
stop in between leaves the old ones whole. Earlier versions stay readable through earlier records.
A store has one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ROUTING = ["month", "day"]


@dataclass
class Commit:
    """A commit record: its number, the version folder of each day, and the rows' schema."""

    number: int
    versions: dict[str, str]
    schema: StructType


class DayStore:
    """A table of days in the folder ``path``, which any file system that Spark reads may hold."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _file(self, name: str):
        """The file system and the path of a file in the store."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def latest(self, number: int | None = None) -> Commit | None:
        """The highest commit record, or that of the given number; None if there is none."""
        files, folder = self._file("_commits")
        if not files.exists(folder):
            return None
        names = [f.getPath().getName() for f in files.listStatus(folder)]
        numbers = [int(n[:-5]) for n in names if n.endswith(".json") and n[0] != "."]
        if number is None:
            number = max(numbers, default=None)
        if number not in numbers:
            return None
        record = json.loads(self.spark.read.text(f"{self.path}/_commits/{number:012d}.json", wholetext=True).first()[0])
        return Commit(number, record["versions"], StructType.fromJson(record["schema"]))

    def days(self) -> list[str]:
        """All days published so far, also those without rows."""
        commit = self.latest()
        return sorted(commit.versions) if commit else []

    def read(self, number: int | None = None, days: Iterable[str] | None = None) -> DataFrame | None:
        """The rows of all days or of some, as of the highest commit record or an earlier one; None if nothing was published."""
        commit = self.latest(number)
        if commit is None:
            return None
        wanted = set(commit.versions if days is None else days)
        folders = [f"{self.path}/version={v}/month={d[:6]}/day={d}" for d, v in sorted(commit.versions.items()) if d in wanted]
        folders = [f for f in folders if self._has_rows(f)]
        if not folders:
            return self.spark.createDataFrame([], commit.schema)
        rows = self.spark.read.schema(commit.schema).option("basePath", self.path).parquet(*folders)
        return rows.select(commit.schema.names)

    def _has_rows(self, folder: str) -> bool:
        files, path = self._file(folder[len(self.path) + 1:])
        return files.exists(path)

    def write(self, rows: DataFrame) -> str:
        """Write rows, which have the columns ``month`` and ``day``, to a new version folder that no reader sees yet."""
        version = uuid.uuid4().hex
        rows.write.partitionBy(*ROUTING).parquet(f"{self.path}/version={version}")
        return version

    def publish(self, version: str, days: Iterable[str], schema: StructType) -> int:
        """Let ``version`` hold exactly the given days from now on; a day without rows in it becomes empty."""
        before = self.latest()
        number = before.number + 1 if before else 0
        versions = (before.versions if before else {}) | {day: version for day in days}
        files, target = self._file(f"_commits/{number:012d}.json")
        _, draft = self._file(f"_commits/.{uuid.uuid4().hex}")
        out = files.create(draft)
        out.write(bytearray(json.dumps({"versions": versions, "schema": schema.jsonValue()}).encode()))
        out.close()
        if files.exists(target) or not files.rename(draft, target):
            raise RuntimeError(f"another writer published to {self.path}")
        return number

    def replace(self, rows: DataFrame, days: Iterable[str]) -> str:
        """Write and publish: each of ``days`` holds the given rows of that day afterwards, and no others."""
        version = self.write(rows)
        self.publish(version, days, rows.schema)
        return version

    def written(self, version: str, schema: StructType) -> DataFrame:
        """The rows of one version folder, published or not."""
        return self.spark.read.schema(schema).parquet(f"{self.path}/version={version}").select(schema.names)


def with_month(rows: DataFrame) -> DataFrame:
    """Rows with the routing column ``month`` of their ``day``."""
    return rows.withColumn("month", F.substring("day", 1, 6))
