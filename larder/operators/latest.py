"""Keeping the latest version of each keyed record.

``max_by`` over a struct of the ordering columns picks the winning row inside
an ordinary aggregation, so Spark combines partial winners map-side before
the shuffle. A key holding a large share of the rows therefore costs one
partial aggregate per task, not a sort of all its rows in one task as a
``row_number`` window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Ties on the full ``order`` tuple are only expected between identical
    rows; otherwise the winner among tied rows is the greatest value tuple.
    """
    columns = [c for c in (columns or df.columns) if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order],
                        *[F.col(c) for c in columns if c not in order])
    winner = F.max_by(F.struct(*[F.col(c) for c in columns]), ordering).alias("_w")
    return (df.groupBy(*keys).agg(winner)
            .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in columns]))
