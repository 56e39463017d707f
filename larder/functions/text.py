"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove U+0020 spaces at both ends; tabs and other white space stay."""
    return F.btrim(_col(c), F.lit(" "))


def trim_lower(c: str | Column) -> Column:
    """Trim U+0020 spaces, then lower-case over full Unicode."""
    return F.lower(trim_spaces(c))


def byte_length(c: str | Column) -> Column:
    """Length in UTF-8 bytes."""
    return F.octet_length(_col(c))


def char_length(c: str | Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(c))
