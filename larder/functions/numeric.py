"""Numeric helpers: rounding, ratios and banding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_even(c: str | Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` places, ties to even, as rint(x*10^d)/10^d."""
    scale = float(10 ** digits)
    return F.rint(_col(c).cast("double") * scale) / scale


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double, NULL when den is NULL or 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def first_band(value: Column, bands: Sequence[tuple[float, str]], default: str) -> Column:
    """Label of the first band whose lower bound ``value`` reaches.

    ``bands`` is ordered from the highest bound down. A NULL value falls
    through to ``default``.
    """
    out = None
    for bound, label in bands:
        cond = value >= F.lit(bound)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def is_finite(c: str | Column) -> Column:
    """True for a value that is neither NULL, NaN nor infinite."""
    col = _col(c).cast("double")
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))
