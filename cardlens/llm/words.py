"""Words and lines of a text column, as built-in column expressions.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAP))


def word_count(text: Column) -> Column:
    """Number of words of a text."""
    return F.size(words(text)).cast("long")


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    A long array that a lambda refers to would otherwise be computed again for
    each element.
    """
    return F.element_at(F.transform(F.array(value), use), 1)
