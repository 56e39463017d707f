"""Declared standardisation of a landed table.

A spec lists, per source column, its snake_case name, a target type and an
optional default. Names are normalised to snake_case; text is trimmed;
numbers, decimals, dates and booleans are parsed leniently (malformed values
become NULL and are then filled with the default, if one is declared).
Everything is a Column expression over the whole table.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.parsing import LOOSE_DECIMAL_SHAPE, NAN_WORDS, lenient_int
from larder.functions.text import trim_spaces
from larder.sources import Tables

# Text read as true and as false when parsing booleans (compared lower-cased).
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")


def snake_case(name: str) -> str:
    """'Model Year' -> 'model_year', 'displacementCC' -> 'displacement_cc'."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip())
    s = re.sub(r"[^0-9A-Za-z]+", "_", s)
    return s.strip("_").lower()


@dataclass(frozen=True)
class ColumnSpec:
    source: str
    kind: str  # "string", "lower", "int", "double", "decimal(p,s)", "date:<pattern>", "boolean"
    name: str | None = None
    default: object = None


def _parse(c: Column, kind: str) -> Column:
    t = trim_spaces(c)
    numeric = F.when(t.rlike(LOOSE_DECIMAL_SHAPE) & ~F.lower(t).isin(*NAN_WORDS), t)
    if kind == "string":
        return t
    if kind == "lower":
        return F.lower(t)
    if kind == "int":
        return lenient_int(c)
    if kind == "double":
        return numeric.try_cast("double")
    if kind.startswith("decimal"):
        return numeric.try_cast(kind)
    if kind.startswith("date:"):
        return F.try_to_timestamp(t, F.lit(kind[5:])).cast("date")
    if kind == "boolean":
        low = F.lower(t)
        return F.when(low.isin(*TRUE_WORDS), F.lit(True)).when(low.isin(*FALSE_WORDS), F.lit(False))
    raise ValueError(f"unknown kind {kind}")


def standardize(df: DataFrame, spec: Sequence[ColumnSpec]) -> DataFrame:
    cols = []
    for s in spec:
        value = _parse(F.col(s.source), s.kind)
        if s.default is not None:
            value = F.coalesce(value, F.lit(s.default).cast(value_type(s.kind)))
        cols.append(value.alias(s.name or snake_case(s.source)))
    return df.select(*cols)


def value_type(kind: str) -> str:
    if kind in ("lower",):
        return "string"
    if kind.startswith("date:"):
        return "date"
    return kind


# The vehicle extract as the marts want it: decimals with fixed scale, a
# lower-case origin with a default, and the name kept as the make.
VEHICLE_SPEC = (
    ColumnSpec("mpg", "decimal(6,2)"),
    ColumnSpec("cylinders", "int"),
    ColumnSpec("displacement", "decimal(8,2)"),
    ColumnSpec("horsepower", "decimal(8,2)"),
    ColumnSpec("weight", "int"),
    ColumnSpec("acceleration", "decimal(6,2)"),
    ColumnSpec("model_year", "int"),
    ColumnSpec("origin", "lower", default="unknown"),
    ColumnSpec("name", "string", name="make"),
)


def standardize_table_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return standardize(Tables(spark, base)["cars"], VEHICLE_SPEC)
