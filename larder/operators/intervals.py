"""Joining rows with the version of something that was valid at their time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_valid_version(rows: DataFrame, versions: DataFrame, key: str, time: str, attributes: Sequence[str],
                       start: str = "valid_from", end: str = "valid_to", bucket: str = "week") -> DataFrame:
    """``rows`` with the ``attributes`` of the version of their ``key`` with start <= time < end, or NULL.

    Rows and versions meet per key and ``bucket`` of time: a version is filed
    under each bucket that it covers. So a key with a large share of the rows
    is spread over as many tasks as there are buckets, and a row is compared
    with the versions of its own bucket only. An open version ends with the
    latest row. Versions of a key must not overlap.
    """
    latest = rows.agg(F.max(time)).first()[0]
    last = F.least(F.coalesce(end, F.lit(latest)), F.lit(latest))
    step = F.expr(f"interval 1 {bucket}")
    filed = versions.where(F.col(start) <= F.lit(latest)).select(
        F.col(key).alias("_key"), F.explode(F.sequence(F.date_trunc(bucket, start), F.date_trunc(bucket, F.greatest(last, F.col(start))), step)).alias("_in"),
        F.col(start).alias("_start"), F.col(end).alias("_end"), *(F.col(a).alias(f"_version_{a}") for a in attributes))
    valid = ((F.col(key) == F.col("_key")) & (F.date_trunc(bucket, time) == F.col("_in")) & (F.col("_start") <= F.col(time))
             & (F.col("_end").isNull() | (F.col(time) < F.col("_end"))))
    return rows.join(filed, valid, "left").select(*rows.columns, *(F.col(f"_version_{a}").alias(a) for a in attributes))
