"""Column expressions shared by all models: parsing, text, numbers and time."""

from larder.functions.numeric import first_band, is_finite, ratio, round_even
from larder.functions.parsing import (
    is_blank,
    lenient_bigint,
    lenient_decimal,
    lenient_int,
    strict_double_or_nan_null,
    strict_int,
    strict_int_or_nan_null,
)
from larder.functions.text import byte_length, char_length, trim_lower, trim_spaces
from larder.functions.time import date_key, utc_date, utc_month, utc_timestamp, weekday_name

__all__ = [
    "byte_length", "char_length", "date_key", "first_band", "is_blank", "is_finite",
    "lenient_bigint", "lenient_decimal", "lenient_int", "ratio", "round_even",
    "strict_double_or_nan_null", "strict_int", "strict_int_or_nan_null", "trim_lower",
    "trim_spaces", "utc_date", "utc_month", "utc_timestamp", "weekday_name",
]
