"""Reading the delivered tables: raw journal lines, listings and lookup snapshots, stored as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = (
    "clearing_lines",
    "fee_lines",
    "dispute_lines",
    "settlement_lines",
    "chargeback_lines",
    "acquiring_sett_lines",
    "delivery_files",
    "card_bins",
    "code_labels",
    "txn_codes",
    "settle_dims",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of the feed folder, ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


class Tables:
    """Lazy access to the tables of one feed folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in FEED_TABLES:
            # Read once per job; later uses share the DataFrame (and its schema lookup).
            df = read_table(self.spark, self.base_dir, name)
            self.__dict__[name] = df
            return df
        raise AttributeError(name)
