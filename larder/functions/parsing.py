"""Typing text columns.

Raw tables hold every value as text. Two parsing modes exist:

- *strict*: the column is contracted to hold a number, so malformed text is a
  data error and stops the job (``raise_error``), while NULL stays NULL;
- *lenient*: malformed text becomes NULL.

All of it is plain Column expressions, so it runs inside whole-stage codegen
and behaves the same whether or not ANSI mode is on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.text import trim_spaces

# Text shapes accepted as numbers, checked after trimming U+0020 spaces. ``\z`` is the
# end of the text, where ``$`` would also allow a line break.
INT_SHAPE = r"^[+-]?[0-9]+\z"
DECIMAL_SHAPE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Decimal text as it appears in landed CSVs: "18", "18.5", ".5", "18.".
LOOSE_DECIMAL_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Words that spell not-a-number in landed numeric text (compared lower-cased).
NAN_WORDS = ("nan",)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: str | Column, bits: int = 32) -> Column:
    """Integer text (optional sign, digits) within range, else NULL."""
    t = trim_spaces(_col(c))
    target = "int" if bits == 32 else "bigint"
    return F.when(t.rlike(INT_SHAPE), t.try_cast(target))


def lenient_bigint(c: str | Column) -> Column:
    return lenient_int(c, bits=64)


def lenient_decimal(c: str | Column) -> Column:
    """Plain decimal text (sign, digits, optional fraction) as double, else NULL."""
    t = trim_spaces(_col(c))
    return F.when(t.rlike(DECIMAL_SHAPE), t.try_cast("double"))


def _or_stop(parsed: Column, col: Column, message: str, kind: str) -> Column:
    """``parsed``, or NULL for NULL input; any other unparsed value stops the job.

    ``coalesce`` evaluates the parse once and reaches ``raise_error`` only for
    rows it could not parse.
    """
    stop = F.raise_error(F.concat(F.lit(message), col)).cast(kind)
    return F.coalesce(parsed, F.when(col.isNotNull(), stop))


def strict_int(c: str | Column, what: str = "value") -> Column:
    """Integer text as int; NULL stays NULL and anything else stops the job."""
    col = _col(c)
    return _or_stop(lenient_int(col), col, f"malformed integer in {what}: ", "int")


def strict_double_or_nan_null(c: str | Column, what: str = "value") -> Column:
    """Decimal text as double, with NULL and not-a-number text giving NULL.

    Malformed text stops the job. The result never holds NaN.
    """
    col = _col(c)
    t = trim_spaces(col)
    parsed = F.when(t.rlike(LOOSE_DECIMAL_SHAPE), t.try_cast("double"))
    usable = F.when(~F.lower(t).isin(*NAN_WORDS), col)
    return _or_stop(parsed, usable, f"malformed number in {what}: ", "double")


def strict_int_or_nan_null(c: str | Column, what: str = "value") -> Column:
    """Integer text as int, with NULL and not-a-number text giving NULL."""
    col = _col(c)
    usable = F.when(~F.lower(trim_spaces(col)).isin(*NAN_WORDS), col)
    return _or_stop(lenient_int(col), usable, f"malformed integer in {what}: ", "int")


def is_blank(c: str | Column) -> Column:
    """NULL, or empty after removing U+0020 spaces at both ends."""
    col = _col(c)
    return col.isNull() | (trim_spaces(col) == "")
