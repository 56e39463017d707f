"""Type-2 history from a change feed, and exact dense numbering, both without
sending one key's rows to a single task.

A plain ``lag`` window partitioned by key puts all changes of a key into one
task, and a popular key can hold a large share of the feed. Here each key's
changes are first cut into time buckets (days by default). Windows run per
(key, bucket), and only one summary row per bucket (its last change, or its
first version) crosses bucket borders through a second, much smaller window
per key. The result is exact: every change is compared with its true
predecessor and every version learns its true successor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.staging import stage


def _attrs_equal(a: Column, b: Column, attrs: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in attrs:
        cond = cond & a[c].eqNullSafe(b[c])
    return cond


def type2_history(changes: DataFrame, key: str, attrs: Sequence[str], ts: str, tiebreak: str,
                  bucket: str = "day") -> DataFrame:
    """Versions of each key: a change opens a version unless it repeats the previous attributes.

    Returns ``key, *attrs, valid_from, valid_to, is_current, tiebreak`` where
    ``tiebreak`` is the column that orders changes with equal ``ts`` (and
    identifies the version's first change).
    """
    order = F.struct(F.col(ts), F.col(tiebreak))
    rows = changes.select(key, *attrs, ts, tiebreak,
                          F.date_trunc(bucket, F.col(ts)).alias("_bucket"),
                          F.struct(*attrs).alias("_attrs"), order.alias("_order"))

    # Previous change: inside the bucket from a window, across buckets from the
    # last change of the previous non-empty bucket.
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(ts, tiebreak)
    rows = rows.withColumn("_prev", F.lag("_attrs").over(in_bucket))
    bucket_last = (rows.groupBy(key, "_bucket")
                   .agg(F.max_by("_attrs", "_order").alias("_last")))
    across = Window.partitionBy(key).orderBy("_bucket")
    bucket_last = bucket_last.withColumn("_prev_bucket_last", F.lag("_last").over(across))
    rows = rows.join(bucket_last.select(key, "_bucket", "_prev_bucket_last"), [key, "_bucket"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_bucket_last"))
    versions = rows.where(prev.isNull() | ~_attrs_equal(F.col("_attrs"), prev, attrs))

    # Next version: inside the bucket from a window, across buckets from the
    # first version of the next non-empty bucket.
    versions = versions.withColumn("_next", F.lead(ts).over(in_bucket))
    bucket_first = (versions.groupBy(key, "_bucket")
                    .agg(F.min_by(ts, "_order").alias("_first")))
    bucket_first = bucket_first.withColumn("_next_bucket_first", F.lead("_first").over(across))
    versions = versions.join(bucket_first.select(key, "_bucket", "_next_bucket_first"),
                             [key, "_bucket"])
    valid_to = F.coalesce(F.col("_next"), F.col("_next_bucket_first"))
    return versions.select(key, *attrs, F.col(ts).alias("valid_from"), valid_to.alias("valid_to"),
                           valid_to.isNull().alias("is_current"), tiebreak)


def dense_number(values: DataFrame, column: str, name: str = "id",
                 partitions: int | None = None) -> DataFrame:
    """Number the distinct values of ``column`` 1..n in ascending order.

    The values are range-partitioned and sorted, each partition numbers its
    own rows, and a tiny table of per-partition counts supplies the offsets.
    The sorted values are stored first, so both passes see the same
    partitioning. No task ever holds more than one range.
    """
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    ranged = (distinct.repartitionByRange(partitions, column) if partitions
              else distinct.repartitionByRange(column)).sortWithinPartitions(column)
    staged = stage(ranged.withColumn("_part", F.spark_partition_id()))
    local = staged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(column)))
    counts = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding,
                                                                         -1)), F.lit(0)))
    # One row per partition: a proven-small side.
    return (local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .select(column, (F.col("_offset") + F.col("_local")).cast("int").alias(name)))
