"""Reading the landed tables of one data folder.

Each table is one Parquet dataset named ``<name>.parquet`` inside the folder.
Reads are lazy, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, path)["orders"]``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.base}/{name}.parquet")
