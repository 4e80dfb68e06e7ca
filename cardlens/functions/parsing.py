"""Lenient parsing of feed text into numbers, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with optional fraction (or a
# bare fraction), optional exponent. Anything else is unreadable.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def nan_to_null(c: Column) -> Column:
    """NaN is the feed's missing marker; turn it into NULL."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c.cast("double"))


def lenient_double(text: Column) -> Column:
    """Trim surrounding white space and read a decimal number, else NULL.

    Empty text, words (including 'NaN' and 'Infinity'), decimal commas and
    junk give NULL; negative values are kept.
    """
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    readable = trimmed.rlike(DECIMAL_PATTERN)
    return F.when(readable, trimmed.try_cast("double"))


def label_int(text: Column) -> Column:
    """Text label to integer class: missing or unreadable is 0, fractions truncate."""
    value = lenient_double(text)
    return F.coalesce(F.when(F.abs(value) < 2147483648.0, value.cast("int")), F.lit(0))
