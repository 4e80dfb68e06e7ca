"""Boosted ensembles: AdaBoost of threshold rules and gradient-boosted trees.

Several folds are boosted side by side: each round is the same few jobs for all
of them. Weights and residuals are recomputed in the tasks from the rounds so
far, so nothing is stored between rounds. AdaBoost's cut points do not depend
on the weights and are found once; a boosted tree's cut points are remembered
by the splits that lead to them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions.rowwise import sigmoid
from cardlens.ml.trees import Tree, TreeFit, grow_trees
from cardlens.operators.cells import even_cells
from cardlens.operators.splits import Rule, best_rules, search_splits


@dataclass
class AdaBoost:
    features: list[str]
    rules: list[Rule] = field(default_factory=list)
    alphas: list[float] = field(default_factory=list)

    def margins(self, x: np.ndarray) -> np.ndarray:
        return sum((a * r.votes(x) for a, r in zip(self.alphas, self.rules)), np.zeros(len(x)))

    def values(self, x: np.ndarray) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(np.clip(-2.0 * self.margins(x), -500, 500)))

    def margin(self) -> Column:
        expr = F.lit(0.0)
        for alpha, rule in zip(self.alphas, self.rules):
            below = F.col(self.features[rule.feature]) < F.lit(rule.threshold)
            expr = expr + F.lit(alpha) * F.when(below, F.lit(float(-rule.polarity))).otherwise(F.lit(float(rule.polarity)))
        return expr

    def probability(self) -> Column:
        return sigmoid(F.lit(2.0) * self.margin())


def _labelled(rows: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    place = F.col("place") if "place" in rows.columns else F.lit(0)
    return rows.select(*features, F.col(label).cast("double").alias("y"), place.alias("place"))


def _before(limit: int | None, place: np.ndarray) -> np.ndarray:
    return np.ones(len(place)) if limit is None else (place < limit).astype(float)


def fit_adaboosts(
    rows: DataFrame, features: Sequence[str], label: str, befores: Sequence[int | None], rounds: int = 20, cut_points: int = 8
) -> list[AdaBoost]:
    """One ensemble per entry of ``befores``, over the rows with a ``place`` below it (None: all rows).

    Each round: least-weighted-error rule, error clipped to [1e-10, 1 - 1e-10], alpha = ln((1 - e) / e) / 2.
    """
    features = list(features)
    data = _labelled(rows, features, label)
    models = [AdaBoost(features) for _ in befores]

    def inside(fit, x, y, place):
        return np.zeros(len(y), dtype=int), _before(befores[fit], place), y

    def weights(fit, x, y, place):
        # Unnormalised weights exp(-y * margin); errors are divided by their total.
        return _before(befores[fit], place) * np.exp(-np.where(y == 1, 1, -1) * models[fit].margins(x))

    nodes = {(i, 0): dict.fromkeys(range(len(features))) for i in range(len(befores))}
    cuts = {i: search.cuts for (i, _), search in search_splits(data, features, nodes, inside, "classification", m=cut_points).items()}
    for _ in range(rounds):
        for i, rule in best_rules(data, features, cuts, weights).items():
            error = min(max(rule.error, 1e-10), 1 - 1e-10)
            models[i].rules.append(rule)
            models[i].alphas.append(0.5 * math.log((1 - error) / error))
    return models


def fit_adaboost(rows: DataFrame, features: Sequence[str], label: str, rounds: int = 20, cut_points: int = 8) -> AdaBoost:
    return fit_adaboosts(rows, features, label, [None], rounds, cut_points)[0]


@dataclass
class GradientBoosting:
    base: float
    rate: float
    trees: list[Tree] = field(default_factory=list)

    def values(self, x: np.ndarray) -> np.ndarray:
        return sum((self.rate * t.values(x) for t in self.trees), np.full(len(x), self.base))

    def prediction(self) -> Column:
        expr = F.lit(self.base)
        for t in self.trees:
            expr = expr + F.lit(self.rate) * t.expression()
        return expr


def fit_gradient_boostings(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    befores: Sequence[int | None],
    rounds: int = 20,
    rate: float = 0.05,
    max_depth: int = 2,
    min_samples_split: int = 20,
) -> list[GradientBoosting]:
    """One ensemble per entry of ``befores``, as for ``fit_adaboosts``.

    Start at the mean; each round fits a squared-error tree to y - prediction and adds rate times it.
    """
    features = list(features)
    data = _labelled(rows, features, label)
    limits = [F.lit(True) if b is None else F.col("place") < b for b in befores]
    means = data.agg(*[F.avg(F.when(inside, F.col("y"))).alias(str(i)) for i, inside in enumerate(limits)]).first()
    models = [GradientBoosting(float(mean or 0.0), rate) for mean in means]
    fits = [
        TreeFit(max_depth, min_samples_split, before, target=lambda x, y, model=model: y - model.values(x)) for before, model in zip(befores, models)
    ]
    grid = even_cells(data, features)
    for _ in range(rounds):
        for model, tree in zip(models, grow_trees(data, features, "y", fits, "regression", grid=grid)):
            model.trees.append(tree)
    return models


def fit_gradient_boosting(
    rows: DataFrame, features: Sequence[str], label: str, rounds: int = 20, rate: float = 0.05, max_depth: int = 2, min_samples_split: int = 20
) -> GradientBoosting:
    return fit_gradient_boostings(rows, features, label, [None], rounds, rate, max_depth, min_samples_split)[0]
