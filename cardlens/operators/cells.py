"""Order statistics found by counting values in cells that narrow from pass to pass.

A cell is a range of neighbouring values. A pass counts the values of each
cell, so what it sends grows with the cells and not with the rows. Cells that
hold a wanted rank and more than one value are cut into smaller ones for the
next pass. A cell of one value answers at once, however many rows share it.

Doubles are handled as 64-bit integers of the same order, their codes: a cell
of a few codes can then always be cut down to single values.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISSING = np.iinfo(np.int64).max  # code of NaN, above all values
PARTS = 1024  # that a cell is cut into at most
_MANTISSA = np.int64(np.iinfo(np.int64).max)


def order_codes(values: np.ndarray) -> np.ndarray:
    """Integers in the order of the doubles; both zeros are one value, NaN comes last."""
    bits = (np.ascontiguousarray(values, dtype=float) + 0.0).view(np.int64)
    return np.where(np.isnan(values), MISSING, bits ^ ((bits >> 63) & _MANTISSA))


def code_values(codes: np.ndarray) -> np.ndarray:
    """The doubles behind the codes."""
    codes = np.asarray(codes, dtype=np.int64)
    return (codes ^ ((codes >> 63) & _MANTISSA)).view(float)


def whole_range(rows: float) -> np.ndarray:
    """One cell that holds every value of a known number of rows."""
    return np.array([[-MISSING, MISSING - 1, int(rows)]])


def cell_ends(codes: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Each value's new cell, named by its upper end, when (first, last, rows) cells are cut.

    A cell is cut into at most ``PARTS`` parts: its values where there are no more rows, else steps.
    """
    low, high, rows = cells.T
    few = rows <= PARTS
    bounds = np.unique(np.concatenate([low - 1, high, _steps(low[~few], high[~few])]))
    ends = np.r_[bounds, MISSING - 1][np.searchsorted(bounds, codes)]
    at = np.minimum(np.searchsorted(high, codes), len(high) - 1)
    return np.where((codes == MISSING) | (few[at] & (low[at] <= codes) & (codes <= high[at])), codes, ends)


def _steps(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Even steps by value between the ends, and as many by code, which always get down to single values."""
    # Unsigned differences hold even the widest range.
    width = high.view(np.uint64) - low.view(np.uint64)
    step = np.maximum(width // np.uint64(PARTS // 2), np.uint64(1))
    by_code = (low.view(np.uint64) + np.minimum(step * np.arange(PARTS // 2 + 1, dtype=np.uint64)[:, None], width)).view(np.int64)
    with np.errstate(invalid="ignore", over="ignore"):
        steps = np.linspace(code_values(low), code_values(high), PARTS // 2 + 1)
    by_value = np.clip(np.where(np.isfinite(steps), order_codes(steps), high), low, high)
    return np.concatenate([by_code.ravel(), by_value.ravel()])


def wanted_cells(counts: np.ndarray, levels: Sequence[float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells of the order statistics around each level, and how far the level lies between the two."""
    place = np.asarray(levels) * (counts.sum() - 1)
    below = np.floor(place)
    share = place - below
    reached = np.cumsum(counts)
    lower = np.searchsorted(reached, below, side="right")
    upper = np.where(share > 0, np.searchsorted(reached, below + 1, side="right"), lower)
    return lower, np.minimum(upper, len(counts) - 1), share


def between(lower: np.ndarray, upper: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Linear interpolation, exact at both ends."""
    gap = upper - lower
    return np.where(share >= 0.5, upper - gap * (1.0 - share), lower + gap * share)


def even_cells(rows: DataFrame, columns: Sequence[str]) -> list[np.ndarray]:
    """First bounds per column: codes of values that part its rows about evenly."""
    levels = [i / PARTS for i in range(1, PARTS)]
    doubles = rows.select(*[F.col(c).cast("double").alias(c) for c in columns])
    return [np.unique(order_codes(np.array(parts, dtype=float))) for parts in doubles.approxQuantile(list(columns), levels, 0.5 / PARTS)]
