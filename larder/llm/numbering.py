"""Running totals inside groups of any size, without one task per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Slices of a group that are summed apart from each other.
SLICES = 512


def running_total(rows: DataFrame, group: Sequence[str], value: Column, order: Sequence[str],
                  name: str, slices: int = SLICES) -> DataFrame:
    """``rows`` with the sum of ``value`` over the rows before each one in its group.

    A group is cut into ``slices`` by a hash of the ``order`` columns. Rows are
    ordered inside a slice, slices follow each other, and each slice starts
    from the total of those before it, so a group with most of the rows is
    still spread over many tasks. ``rows`` is read twice: pass a stored table.
    Rows that are equal in all ``order`` columns may swap places, which changes
    nothing if they are copies.
    """
    cut = rows.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int")).withColumn("_value", value.cast("long"))
    keys = [*group, "_slice"]
    totals = cut.groupBy(*keys).agg(F.sum("_value").alias("_sum"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*(F.col(k).alias(f"_start_{k}") for k in keys),
                           F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = cut.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
    matched = [F.col(k).eqNullSafe(F.col(f"_start_{k}")) for k in keys]
    return summed.join(starts, matched, "left").select(
        *rows.columns, (F.col("_start") + F.col("_inside")).alias(name))
