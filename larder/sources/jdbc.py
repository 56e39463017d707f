"""Parallel copy of a database table, split on a numeric key.

Spark opens one connection per range of the split column, so the copy runs
on many executors at once and no rows pass through the driver. The bounds
only shape the ranges: rows outside them still land in the first or last
range, so the copy is complete whatever the bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table_split(spark: SparkSession, url: str, table: str, column: str, lower: int,
                     upper: int, partitions: int, properties: dict[str, str] | None = None
                     ) -> DataFrame:
    return spark.read.jdbc(url=url, table=table, column=column, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions,
                           properties=dict(properties or {}))
