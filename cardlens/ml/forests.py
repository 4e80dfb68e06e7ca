"""Random forests of the trees in ``trees``: bootstrap draws, and features drawn per split."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from cardlens.ml.trees import Tree, TreeFit, grow_trees


def forest_fits(features: Sequence[str], trees: int, max_depth: int, min_rows: int, seed: int = 42, before: int | None = None) -> list[TreeFit]:
    """The fits of one forest; each split searches floor(sqrt(number of features)) features."""
    tried = max(1, math.isqrt(len(features)))
    return [TreeFit(max_depth, min_rows, before, draw=1000 * seed + i, tried=tried) for i in range(trees)]


def fit_forest(
    rows: DataFrame, features: Sequence[str], label: str, kind: str, trees: int, max_depth: int, min_samples_split: int, seed: int = 42
) -> list[Tree]:
    """One forest over all rows."""
    return grow_trees(rows, features, label, forest_fits(features, trees, max_depth, min_samples_split, seed), kind)


def forest_score(trees: Sequence[Tree]) -> Column:
    """Mean of the trees' leaf values."""
    return sum((t.expression() for t in trees[1:]), trees[0].expression()) / len(trees)
