"""Linear models fitted to their exact optimum with distributed sufficient statistics.

Each pass aggregates a (d+1)-vector and a (d+1)x(d+1) matrix: every task
computes its partial sums with NumPy and Spark adds them up by cell, so only
the small matrix reaches the driver, where the Newton step is solved. Several
models over growing stretches of time are fitted in the same passes. Ridge
regression needs one pass; weighted logistic regression converges in a few
Newton passes; the linear SVM follows log barriers towards the exact hinge.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions.rowwise import sigmoid
from cardlens.session import materialise


@dataclass
class Wanted:
    """What one fit asks of a pass: the loss at each trial, slopes and curvature at the first one."""

    trials: np.ndarray  # a row of coefficients each, intercept first
    barrier: float = 0.0


@dataclass
class Sums:
    losses: np.ndarray
    slope: np.ndarray
    curve: np.ndarray


def _logistic_terms(y, w, margin, barrier):
    p = 1.0 / (1.0 + np.exp(-np.clip(margin, -500.0, 500.0)))
    tiny = 1e-300
    return -w * (y * np.log(p + tiny) + (1 - y) * np.log(1 - p + tiny)), w * (p - y), w * p * (1.0 - p)


def _hinge_terms(y, w, margin, barrier):
    """The hinge w * max(0, 1 - y * f) from inside: its least slack plus log barriers at both of the slack's bounds.

    The least slack has a closed form, so a row needs no state between passes.
    """
    short = 1.0 - y * margin
    root = np.hypot(w * short, 2.0 * barrier)
    slack = (2.0 * barrier + root + w * short) / (2.0 * w)
    spare = (2.0 * barrier + root - w * short) / (2.0 * w)
    loss = w * slack - barrier * (np.log(slack) + np.log(spare))
    return loss, -y * barrier / spare, barrier / spare**2 * (1.0 - w * short / root) / 2.0


def _passes(rows: DataFrame, features: Sequence[str], befores: Sequence[int | None], terms: Callable, wanted: dict[int, Wanted]) -> dict[int, Sums]:
    """One pass over the rows for all fits that still ask for something.

    ``terms`` gives each row's loss, slope and curvature. A task sends one set of sums per fit, whatever its rows.
    """
    feats, size = list(features), len(features) + 1

    def partial(batches):
        sums = {i: np.zeros(len(ask.trials) + size + size * size) for i, ask in wanted.items()}
        for pdf in batches:
            x = np.column_stack([np.ones(len(pdf)), pdf[feats].to_numpy(dtype=float)])
            y, w, place = (pdf[c].to_numpy() for c in ("_y", "_w", "_place"))
            for i, ask in wanted.items():
                inside = slice(None) if befores[i] is None else place < befores[i]
                own, label, weight = x[inside], y[inside], w[inside]
                losses = [terms(label, weight, own @ trial, ask.barrier)[0].sum() for trial in ask.trials]
                _, slope, curve = terms(label, weight, own @ ask.trials[0], ask.barrier)
                sums[i] += np.concatenate([losses, own.T @ slope, ((own * curve[:, None]).T @ own).ravel()])
        for i, cells in sums.items():
            yield pd.DataFrame({"fit": i, "k": np.arange(len(cells)), "v": cells})

    cells = rows.mapInPandas(partial, "fit int, k int, v double").groupBy("fit", "k").agg(F.sum("v").alias("v")).toPandas()
    out = {}
    for i, own in cells.sort_values("k").groupby("fit"):
        flat, count = own["v"].to_numpy(), len(wanted[i].trials)
        out[i] = Sums(flat[:count], flat[count : count + size], flat[count + size :].reshape(size, size))
    return out


def _weighted(df: DataFrame, features: Sequence[str], y: Column, w: Column) -> DataFrame:
    place = F.col("place") if "place" in df.columns else F.lit(0)
    return df.select(*features, y.cast("double").alias("_y"), w.cast("double").alias("_w"), place.cast("long").alias("_place"))


def _sizes(rows: DataFrame, befores: Sequence[int | None]) -> list[int]:
    return list(rows.agg(*[F.count_if(F.lit(True) if b is None else F.col("_place") < b).alias(str(i)) for i, b in enumerate(befores)]).first())


class LinearModel:
    """Fitted coefficients: intercept first, then one per feature."""

    def __init__(self, features: Sequence[str], coefficients: np.ndarray):
        self.features = list(features)
        self.coefficients = np.asarray(coefficients, dtype=float)

    @property
    def intercept(self) -> float:
        return float(self.coefficients[0])

    def score(self) -> Column:
        expr = F.lit(self.intercept)
        for f, c in zip(self.features, self.coefficients[1:]):
            expr = expr + F.col(f) * F.lit(float(c))
        return expr

    def probability(self) -> Column:
        return sigmoid(self.score())

    def values(self, x: np.ndarray) -> np.ndarray:
        return self.intercept + x @ self.coefficients[1:]

    def terms(self) -> list[tuple[str, float]]:
        return [("intercept", self.intercept)] + [(f, float(c)) for f, c in zip(self.features, self.coefficients[1:])]


def fit_ridges(df: DataFrame, features: Sequence[str], label: str, l2: float, befores: Sequence[int | None] = (None,)) -> list[LinearModel]:
    """Minimise mean((y - b - w.x)^2) / 2 + l2 * |w|^2 / 2; the intercept is not penalised.

    One model per entry of ``befores``, over the rows with a ``place`` below it
    (None: all). One pass serves all: rows are summed by the stretch between two
    limits, and each model takes the running total up to its own.
    """
    feats, size = list(features), len(features) + 1
    limits = sorted({b for b in befores if b is not None})

    def partial(batches):
        sums = np.zeros((len(limits) + 1, size + 1, size + 1))
        for pdf in batches:
            x = np.column_stack([np.ones(len(pdf)), pdf[feats].to_numpy(dtype=float), pdf["_y"].to_numpy()])
            stretch = np.searchsorted(limits, pdf["_place"].to_numpy(), side="right")
            for i in np.unique(stretch):
                own = x[stretch == i]
                sums[i] += own.T @ own
        yield pd.DataFrame({"k": np.arange(sums.size), "v": sums.ravel()})

    cells = dict(_weighted(df, features, F.col(label), F.lit(1.0)).mapInPandas(partial, "k int, v double").groupBy("k").agg(F.sum("v")).collect())
    shape = (len(limits) + 1, size + 1, size + 1)
    running = np.cumsum(np.array([cells.get(i, 0.0) for i in range(math.prod(shape))]).reshape(shape), axis=0)
    penalty = l2 * np.diag([0.0] + [1.0] * (size - 1))
    models = []
    for before in befores:
        total = running[-1 if before is None else limits.index(before)]
        n = max(total[0, 0], 1.0)
        models.append(LinearModel(features, np.linalg.lstsq(total[:size, :size] / n + penalty, total[:size, size] / n, rcond=None)[0]))
    return models


def fit_ridge(df: DataFrame, features: Sequence[str], label: str, l2: float) -> LinearModel:
    return fit_ridges(df, features, label, l2)[0]


def fit_logistics(
    df: DataFrame, features: Sequence[str], label: str, l2: float, positive_weight: float = 1.0,
    befores: Sequence[int | None] = (None,), max_iter: int = 50, tol: float = 1e-12,
) -> list[LinearModel]:
    """Minimise sum(c_i * logloss_i) / n + l2 * |w|^2 / 2 by Newton's method, one model per entry of ``befores``.

    c_i is ``positive_weight`` for rows with label 1, else 1; labels other
    than 0 and 1 enter the loss with their value. Each pass serves all models that have not converged.
    """
    y = F.col(label).cast("double")
    rows = materialise(_weighted(df, features, y, F.when(y == 1, F.lit(float(positive_weight))).otherwise(F.lit(1.0))))
    sizes = _sizes(rows, befores)
    penalty = l2 * np.diag([0.0] + [1.0] * len(features))
    betas = [np.zeros(len(features) + 1) for _ in befores]
    going = {i for i, n in enumerate(sizes) if n}
    for _ in range(max_iter):
        if not going:
            break
        for i, sums in _passes(rows, features, befores, _logistic_terms, {i: Wanted(betas[i][None]) for i in going}).items():
            curve = sums.curve / sizes[i] + penalty + 1e-12 * np.eye(len(penalty))
            step = np.linalg.solve(curve, sums.slope / sizes[i] + penalty @ betas[i])
            betas[i] = betas[i] - step
            if np.max(np.abs(step)) <= tol * max(1.0, np.max(np.abs(betas[i]))):
                going.discard(i)
    return [LinearModel(features, beta) for beta in betas]


def fit_logistic(df: DataFrame, features: Sequence[str], label: str, l2: float, positive_weight: float = 1.0) -> LinearModel:
    return fit_logistics(df, features, label, l2, positive_weight)[0]


FIRST_BARRIER, LAST_BARRIER, BARRIER_STEP = 0.1, 1e-7, 0.2


@dataclass
class _Descent:
    """One SVM fit's state between passes."""

    beta: np.ndarray
    trials: np.ndarray
    barrier: float = FIRST_BARRIER


def fit_linear_svms(
    df: DataFrame, features: Sequence[str], label: str, l2: float, positive_weight: float = 1.0,
    befores: Sequence[int | None] = (None,), max_passes: int = 400,
) -> list[LinearModel]:
    """Minimise sum(c_i * hinge_i) / n + l2 * |w|^2 / 2, the intercept unpenalised, one model per entry of ``befores``.

    Labels: class above 0 is +1, else -1; c_i is ``positive_weight`` for +1
    rows. An interior-point method: Newton steps on the hinge with log
    barriers, which shrink until the solution is within about twice the last
    barrier of the optimum. A pass tries all step lengths of all models at
    once, and already takes the slopes at the full step, which is mostly the best.
    """
    y = F.when(F.col(label) > 0, F.lit(1.0)).otherwise(F.lit(-1.0))
    rows = materialise(_weighted(df, features, y, F.when(y > 0, F.lit(float(positive_weight))).otherwise(F.lit(1.0))))
    sizes = _sizes(rows, befores)
    penalty = l2 * np.diag([0.0] + [1.0] * len(features))
    start = np.zeros(len(features) + 1)
    fits = {i: _Descent(start, start[None]) for i in range(len(befores))}
    going = {i for i, n in enumerate(sizes) if n}
    lengths = 0.5 ** np.arange(12)[:, None]
    for _ in range(max_passes):
        if not going:
            break
        for i, sums in _passes(rows, features, befores, _hinge_terms, {i: Wanted(fits[i].trials, fits[i].barrier) for i in going}).items():
            fit = fits[i]
            values = sums.losses / sizes[i] + 0.5 * l2 * (fit.trials[:, 1:] ** 2).sum(axis=1)
            best = int(np.argmin(values))
            fit.beta = fit.trials[best]
            if best:
                fit.trials = fit.beta[None]
                continue
            slope, curve = sums.slope / sizes[i] + penalty @ fit.beta, sums.curve / sizes[i] + penalty
            step = np.linalg.solve(curve + 1e-13 * np.eye(len(curve)), slope)
            last = fit.barrier <= LAST_BARRIER
            if slope @ step > (1e-4 if last else 0.1) * fit.barrier:
                fit.trials = fit.beta - lengths * step
            elif last:
                going.discard(i)
            else:
                fit.barrier, fit.trials = fit.barrier * BARRIER_STEP, fit.beta[None]
    return [LinearModel(features, fits[i].beta) for i in range(len(befores))]


def fit_linear_svm(df: DataFrame, features: Sequence[str], label: str, l2: float, positive_weight: float = 1.0) -> LinearModel:
    return fit_linear_svms(df, features, label, l2, positive_weight)[0]
