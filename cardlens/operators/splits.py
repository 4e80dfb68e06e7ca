"""Best splits of many tree nodes at once.

A search covers nodes of several fits: each fit has its own rows (those before
a time position, or a draw with replacement from them) and its own target.
Tasks count rows and add up targets per node, feature and cell of values (see
``cells``); a node's totals then give its cut points and their gains. Only one
row per node and feature reaches the driver, and nothing depends on how many
rows a node has.

Cut points of a feature are its distinct values in the node when at most
``m``, else the distinct interpolated quantiles at ``m`` even levels from 0.1
to 0.9. Rows at or below the threshold go left; missing values go right.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.operators.cells import MISSING, between, cell_ends, code_values, even_cells, order_codes, wanted_cells

ROWS_AT_A_TIME = 65_536
NODE_ROW = -1  # stands for a feature in the row that describes the whole node

_CELLS = "fit int, node int, feature int, cell long, n double, s double, q double, low long, high long, place long, first double"
_FOUND = (
    "fit int, node int, feature int, threshold double, gain double, left_rows double, left_sum double, rows double, total double, "
    "low double, high double, first double, many boolean, cells array<long>, cuts array<double>"
)


@dataclass
class Split:
    feature: int
    threshold: float
    gain: float
    left_rows: float
    left_sum: float


@dataclass
class NodeSearch:
    """What a search finds about one node."""

    rows: float = 0.0
    total: float = 0.0
    low: float = 0.0  # smallest, largest and, in time order, first target
    high: float = 0.0
    first: float = 0.0
    splits: list[Split] = field(default_factory=list)
    cuts: dict[int, list[float]] = field(default_factory=dict)

    def best(self, digits: int) -> Split | None:
        """Largest gain; ties to the earlier feature, then the smaller threshold."""
        return min(self.splits, key=lambda s: (-round(s.gain, digits), s.feature, s.threshold), default=None)


def levels(m: int) -> np.ndarray:
    return np.linspace(0.1, 0.9, m)


def row_blocks(batches: Iterator[pd.DataFrame], features: Sequence[str], others: Sequence[str]) -> Iterator[tuple[np.ndarray, ...]]:
    """Feature matrix and other columns of a task's rows, a bounded number at a time."""
    held: list[pd.DataFrame] = []
    rows = 0

    def block():
        pdf = pd.concat(held, ignore_index=True)
        return pdf[list(features)].to_numpy(dtype=float), *[pdf[c].to_numpy() for c in others]

    for pdf in batches:
        if len(pdf):
            held.append(pdf)
            rows += len(pdf)
        if rows >= ROWS_AT_A_TIME:
            yield block()
            held, rows = [], 0
    if held:
        yield block()


def gini_gain(n, s, q, nl, sl, ql):
    """G(all) - n_l/n G(left) - n_r/n G(right), G(S) = 1 - p^2 - (1 - p)^2."""

    def impurity(rows, total):
        p = total / rows
        return 1.0 - p * p - (1.0 - p) * (1.0 - p)

    return impurity(n, s) - nl / n * impurity(nl, sl) - (n - nl) / n * impurity(n - nl, s - sl)


def variance_gain(n, s, q, nl, sl, ql):
    """Reduction in summed squared error."""
    return (q - s * s / n) - (ql - sl * sl / nl) - ((q - ql) - (s - sl) ** 2 / (n - nl))


GAINS = {"classification": (gini_gain, 12), "regression": (variance_gain, 9)}

# A node's features to search: whether each has over m values, and the cells (first, last, rows) of the wanted ones.
Open = dict[int, tuple[bool, np.ndarray] | None]


def search_splits(
    rows: DataFrame,
    features: Sequence[str],
    nodes: dict[tuple[int, int], Open],
    placed: Callable[[int, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]],
    kind: str,
    grid: list[np.ndarray] | None = None,
    m: int = 10,
) -> dict[tuple[int, int], NodeSearch]:
    """Search the open features of each (fit, node).

    ``rows`` has the features, the target ``y`` and the time position ``place``.
    ``placed(fit, x, y, place)`` gives each row's node, weight and target in a fit.
    What is learnt about the place of cut points is written back into ``nodes``.
    """
    features = list(features)
    grid = grid or even_cells(rows, features)
    gain, digits = GAINS[kind]
    found = {key: NodeSearch() for key in nodes}
    waiting = {key: dict(columns) for key, columns in nodes.items()}
    source = rows.select(*features, F.col("y").cast("double").alias("y"), F.col("place").cast("long").alias("place"))
    while waiting:
        counted = source.mapInPandas(_cell_counter(features, waiting, placed, grid), _CELLS)
        totals = counted.groupBy("fit", "node", "feature", "cell").agg(
            *[F.sum(c).alias(c) for c in ("n", "s", "q")], F.min("low").alias("low"), F.max("high").alias("high"), F.min_by("first", "place").alias("first")
        )
        many = {(*key, f): state[0] for key, columns in waiting.items() for f, state in columns.items() if state is not None}
        results = totals.groupBy("fit", "node").applyInPandas(_chooser(many, m, gain, digits), _FOUND).collect()
        left: dict[tuple[int, int], Open] = {}
        for r in results:
            key = (r.fit, r.node)
            node = found[key]
            if r.feature == NODE_ROW:
                node.rows, node.total, node.low, node.high, node.first = r.rows, r.total, r.low, r.high, r.first
                continue
            nodes[key][r.feature] = (r.many, np.array(r.cells, dtype=np.int64).reshape(-1, 3))
            if r.cuts is None:
                left.setdefault(key, {})[r.feature] = nodes[key][r.feature]
                continue
            node.cuts[r.feature] = r.cuts
            if r.gain is not None:
                node.splits.append(Split(r.feature, r.threshold, r.gain, r.left_rows, r.left_sum))
        waiting = left
    return found


def _cell_counter(features, waiting, placed, grid):
    """Rows and targets per fit, node, feature and cell, for ``mapInPandas``."""
    by_fit: dict[int, dict[int, Open]] = {}
    for (fit, node), columns in waiting.items():
        by_fit.setdefault(fit, {})[node] = columns

    def totals(codes, weight, target, f, state):
        order = np.argsort(codes, kind="stable")
        codes, weight, target = codes[order], weight[order], target[order]
        if state is None:
            cell = np.where(codes == MISSING, MISSING, np.r_[grid[f], MISSING - 1][np.searchsorted(grid[f], codes)])
        else:
            cell = cell_ends(codes, state[1])
        starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
        ends = np.r_[starts[1:], len(cell)] - 1
        sums = [np.add.reduceat(v, starts) for v in (weight, weight * target, weight * target * target)]
        return cell[starts], *sums, codes[starts], codes[ends]

    def count(batches):
        for x, y, place in row_blocks(batches, features, ["y", "place"]):
            codes = order_codes(x)
            for fit, nodes in by_fit.items():
                node, weight, target = placed(fit, x, y, place)
                used = np.flatnonzero(weight > 0)
                used = used[np.argsort(node[used], kind="stable")]
                sorted_nodes = node[used]
                parts = []
                for number, columns in nodes.items():
                    own = used[np.searchsorted(sorted_nodes, number) : np.searchsorted(sorted_nodes, number, side="right")]
                    if not len(own):
                        continue
                    w, t = weight[own].astype(float), target[own]
                    earliest = own[np.argmin(place[own])]
                    reach = order_codes(np.array([t.min(), t.max()]))
                    parts.append((number, NODE_ROW, [0], [w.sum()], [w @ t], [0.0], reach[:1], reach[1:], place[earliest], target[earliest]))
                    for f, state in columns.items():
                        parts.append((number, f, *totals(codes[own, f], w, t, f, state), None, None))
                if parts:
                    sizes = [len(p[2]) for p in parts]
                    columns = {name: np.concatenate([p[i] for p in parts]) for i, name in enumerate(("cell", "n", "s", "q", "low", "high"), 2)}
                    single = {name: np.repeat(np.array([p[i] for p in parts], dtype=kind), sizes) for i, name, kind in
                              ((0, "node", int), (1, "feature", int), (8, "place", object), (9, "first", float))}
                    yield pd.DataFrame({"fit": fit, **single, **columns})[[c.split()[0] for c in _CELLS.split(", ")]]

    return count


def _chooser(many, m, gain, digits):
    """One node's cut points and best split per feature from its cells, for ``applyInPandas``."""

    def search(fit, node, f, part):
        row = dict.fromkeys(name.split()[0] for name in _FOUND.split(", "))
        row.update(fit=fit, node=node, feature=f)
        n, s, q = (part[c].to_numpy() for c in "nsq")
        low, high = part["low"].to_numpy(), part["high"].to_numpy()
        if f == NODE_ROW:
            row.update(rows=n[0], total=s[0], low=code_values(low)[0], high=code_values(high)[0], first=part["first"].iloc[0])
            return row
        known = low != MISSING
        single = (low == high)[known]
        more = many.get((fit, node, f), False) or int(known.sum()) > m
        if more:
            lower, upper, share = wanted_cells(n[known], levels(m))
            wanted = np.unique(np.r_[lower, upper])
        else:
            wanted = np.arange(int(known.sum()))
        row.update(many=more, cells=np.column_stack([low[known][wanted], high[known][wanted], n[known][wanted].astype(np.int64)]).ravel())
        if not single[wanted].all():
            return row
        values = code_values(high[known])
        cuts = np.unique(between(values[lower], values[upper], share)) if more else values
        row["cuts"] = cuts
        # Every cut lies in a cell of one value or between two cells.
        taken = np.searchsorted(values, cuts, side="right")
        nl, sl, ql = (np.r_[0.0, np.cumsum(v[known])][taken] for v in (n, s, q))
        parted = (nl > 0) & (nl < n.sum())
        if parted.any():
            gains = gain(n.sum(), s.sum(), q.sum(), nl[parted], sl[parted], ql[parted])
            best = int(np.argmax(np.round(gains, digits)))
            row.update(threshold=cuts[parted][best], gain=gains[best], left_rows=nl[parted][best], left_sum=sl[parted][best])
        return row

    def choose(pdf):
        fit, node = int(pdf["fit"].iloc[0]), int(pdf["node"].iloc[0])
        pdf = pdf.sort_values(["feature", "cell"])
        return pd.DataFrame([search(fit, node, int(f), part) for f, part in pdf.groupby("feature")])

    return choose


def whole_table(fit: int, x: np.ndarray, y: np.ndarray, place: np.ndarray):
    """One node that holds every row once."""
    return np.zeros(len(y), dtype=int), np.ones(len(y)), y


def table_search(rows: DataFrame, features: Sequence[str], label: str, kind: str, m: int = 10) -> NodeSearch:
    """Cut points and best splits over a whole table."""
    labelled = rows.withColumn("y", F.col(label).cast("double")).withColumn("place", F.lit(0))
    return search_splits(labelled, features, {(0, 0): dict.fromkeys(range(len(features)))}, whole_table, kind, m=m)[0, 0]


@dataclass
class Rule:
    """Predicts -1 below the threshold for polarity 1, from the threshold up for polarity -1; else 1."""

    feature: int
    threshold: float
    polarity: int
    error: float

    def votes(self, x: np.ndarray) -> np.ndarray:
        return np.where(x[:, self.feature] < self.threshold, -self.polarity, self.polarity)


def best_rules(
    rows: DataFrame, features: Sequence[str], cuts: dict[int, dict[int, list[float]]], weights: Callable[..., np.ndarray], digits: int = 12
) -> dict[int, Rule]:
    """Threshold rule of least weighted error per fit, errors divided by the weights' sum.

    ``cuts`` holds each fit's thresholds by feature; ``weights(fit, x, y, place)`` its rows' weights. Class 1 counts
    as +1, all others as -1. Ties go to the earlier feature, the smaller threshold, then polarity 1.
    """
    features = list(features)

    def count(batches):
        for x, y, place in row_blocks(batches, features, ["y", "place"]):
            for fit, columns in cuts.items():
                weight = weights(fit, x, y, place)
                kinds = (np.where(y == 1, weight, 0.0), np.where(y == 1, 0.0, weight))
                for f, thresholds in columns.items():
                    # A missing value is above every threshold; bin j holds values from threshold j - 1 up.
                    place_of = np.where(np.isnan(x[:, f]), len(thresholds), np.searchsorted(thresholds, x[:, f], side="right"))
                    up, down = (np.bincount(place_of, k, len(thresholds) + 1) for k in kinds)
                    yield pd.DataFrame({"fit": fit, "feature": f, "bin": np.arange(len(up)), "up": up, "down": down})

    counted = rows.select(*features, F.col("y").cast("double").alias("y"), F.col("place").cast("long").alias("place"))
    counted = counted.mapInPandas(count, "fit int, feature int, bin int, up double, down double")
    bins: dict[tuple[int, int], np.ndarray] = {}
    for r in counted.groupBy("fit", "feature", "bin").agg(F.sum("up").alias("up"), F.sum("down").alias("down")).collect():
        bins.setdefault((r.fit, r.feature), np.zeros((2, len(cuts[r.fit][r.feature]) + 1)))[:, r.bin] = r.up, r.down
    best: dict[int, tuple[tuple, Rule]] = {}
    for (fit, f), (up, down) in bins.items():
        total = up.sum() + down.sum()
        for j, t in enumerate(cuts[fit][f]):
            wrong = up[: j + 1].sum() + down[j + 1 :].sum()
            for polarity, error in ((1, wrong / total), (-1, (total - wrong) / total)):
                key = (round(error, digits), f, t, -polarity)
                if fit not in best or key < best[fit][0]:
                    best[fit] = (key, Rule(f, float(t), polarity, float(error)))
    return {fit: rule for fit, (_, rule) in best.items()}
