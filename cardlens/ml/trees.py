"""Greedy binary trees, any number of them grown level by level in the same Spark jobs.

``grow_trees`` takes a list of fits over one table: trees of several folds, of
a forest, or of both. A fold's rows are those before a time position, so a
fold is a number and not a copy of the table; a bootstrap draw is recomputed
from its seed wherever it is needed. Each level is one search over all open
nodes (see ``splits``). Only node tables, of at most 2^(depth + 1) entries a
tree, reach the driver, and no cached rows or lineage build up.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.operators.cells import PARTS, even_cells, whole_range
from cardlens.operators.splits import GAINS, search_splits

DRAW_BLOCK = 4096


@dataclass
class Node:
    node_id: int
    depth: int
    rows: int
    value: float
    feature: str | None = None
    threshold: float | None = None
    gain: float | None = None

    @property
    def is_leaf(self) -> bool:
        return self.feature is None


@dataclass
class Tree:
    """A fitted tree: node table plus scoring and importance helpers."""

    features: list[str] = field(default_factory=list)
    nodes: dict[int, Node] = field(default_factory=dict)

    def expression(self, node_id: int = 0) -> Column:
        node = self.nodes[node_id]
        if node.is_leaf:
            return F.lit(float(node.value))
        return F.when(
            F.col(node.feature) <= F.lit(float(node.threshold)), self.expression(2 * node_id + 1)
        ).otherwise(self.expression(2 * node_id + 2))

    def places(self, x: np.ndarray) -> np.ndarray:
        """The node that each row of a matrix of ``features`` ends in."""
        split = np.full(max(self.nodes) + 1, -1)
        threshold = np.zeros(len(split))
        for number, node in self.nodes.items():
            if not node.is_leaf:
                split[number], threshold[number] = self.features.index(node.feature), node.threshold
        at = np.zeros(len(x), dtype=int)
        while True:
            inner = np.flatnonzero(split[at] >= 0)
            if not len(inner):
                return at
            now = at[inner]
            at[inner] = 2 * now + np.where(x[inner, split[now]] <= threshold[now], 1, 2)

    def values(self, x: np.ndarray) -> np.ndarray:
        """Leaf value of each row of a matrix of ``features``."""
        by_node = np.zeros(max(self.nodes) + 1)
        for number, node in self.nodes.items():
            by_node[number] = node.value
        return by_node[self.places(x)]

    def importances(self, features: Sequence[str]) -> dict[str, float]:
        """Split gains summed per feature, divided by the tree's total when positive."""
        totals = {f: 0.0 for f in features}
        for node in self.nodes.values():
            if not node.is_leaf:
                totals[node.feature] += node.gain
        s = sum(totals.values())
        return {f: (v / s if s > 0 else 0.0) for f, v in totals.items()}


@dataclass
class TreeFit:
    """One tree to grow.

    ``before``: it sees rows with a time position below this (None: all).
    ``draw``: seed of a bootstrap draw from these rows (None: each row once).
    ``tried``: features drawn afresh for each split (None: all).
    ``target``: turns features and labels into what the tree is fitted to.
    ``known``: where earlier trees of the same rows found their cut points, by the splits that lead there.
    """

    max_depth: int = 5
    min_rows: int = 20
    before: int | None = None
    draw: int | None = None
    tried: int | None = None
    target: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None
    known: dict = field(default_factory=dict)


def drawn_copies(place: np.ndarray, rows: int, seed: int) -> np.ndarray:
    """How often each position comes up in ``rows`` draws with replacement from 0..rows-1.

    Draws are shared out over halves of the positions again and again down to
    blocks, and dealt within a block. So any task finds the copies of its own rows alone.
    """
    copies = np.zeros(len(place), dtype=int)
    inside = place < rows
    for block in np.unique(place[inside] // DRAW_BLOCK):
        first, last, drawn = 0, -(-rows // DRAW_BLOCK), rows
        while last - first > 1:
            middle = (first + last) // 2
            left, size = (middle - first) * DRAW_BLOCK, min(last * DRAW_BLOCK, rows) - first * DRAW_BLOCK
            lower = np.random.default_rng([seed, first, last]).binomial(drawn, left / size)
            first, last, drawn = (first, middle, lower) if block < middle else (middle, last, drawn - lower)
        start = first * DRAW_BLOCK
        dealt = np.random.default_rng([seed, first]).integers(0, min(DRAW_BLOCK, rows - start), drawn)
        own = inside & (place // DRAW_BLOCK == block)
        copies[own] = np.bincount(dealt, minlength=DRAW_BLOCK)[place[own] - start]
    return copies


def _path(tree: Tree, number: int) -> tuple:
    """The splits that lead to a node, with the side taken."""
    steps = []
    while number:
        parent = (number - 1) // 2
        steps.append((tree.nodes[parent].feature, tree.nodes[parent].threshold, number % 2))
        number = parent
    return tuple(steps)


def grow_trees(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    fits: Sequence[TreeFit],
    kind: str = "classification",
    max_cut_points: int = 10,
    total_rows: int | None = None,
    grid: list[np.ndarray] | None = None,
    place: str = "place",
) -> list[Tree]:
    """Grow a Gini (classification) or squared-error (regression) tree per fit.

    ``place`` numbers the rows from 0 in time order. A node is a leaf at
    ``max_depth``, below ``min_rows`` rows, when its labels are all equal (for
    regression: all within 1e-8 + 1e-5*|first| of the first row's in time
    order), when no split has both sides non-empty, or when the best gain is
    at most 0. Rows with value <= threshold go left. Leaves hold the mean label.
    """
    features = list(features)
    labelled = rows.select(*features, F.col(label).cast("double").alias("y"), F.col(place).alias("place"))
    total = total_rows if total_rows is not None else (labelled.count() if any(f.draw is not None and f.before is None for f in fits) else 0)
    grid = grid or even_cells(labelled, features)
    grown = [Tree(features, {0: Node(0, 0, 0, 0.0)}) for _ in fits]

    def placed(number, x, y, at):
        fit = fits[number]
        limit = total if fit.before is None and fit.draw is not None else fit.before
        weight = np.ones(len(y)) if limit is None else (at < limit).astype(float)
        if fit.draw is not None:
            weight = drawn_copies(at, limit, fit.draw).astype(float)
        return grown[number].places(x), weight, y if fit.target is None else fit.target(x, y)

    def tried(number, node):
        fit = fits[number]
        if fit.tried is None:
            return range(len(features))
        return np.random.default_rng([fit.draw or 0, 1, node]).choice(len(features), min(fit.tried, len(features)), replace=False).tolist()

    level = [(i, 0) for i in range(len(fits))]
    while level:
        paths = {(i, node): _path(grown[i], node) for i, node in level}
        nodes = {}
        for i, number in level:
            # The first cells of a small node are its values, those of a large one come from the whole table.
            rows_in = grown[i].nodes[number].rows
            start = (False, whole_range(rows_in)) if 0 < rows_in <= PARTS else None
            nodes[i, number] = {f: fits[i].known.get((paths[i, number], f), start) for f in tried(i, number)}
        found = search_splits(labelled, features, nodes, placed, kind, grid, max_cut_points)
        level = []
        for (i, number), search in found.items():
            fit, node = fits[i], grown[i].nodes[number]
            fit.known.update({(paths[i, number], f): state for f, state in nodes[i, number].items()})
            if number == 0:
                node.rows, node.value = int(search.rows), search.total / search.rows if search.rows else 0.0
            near = 0.0 if kind == "classification" else 1e-8 + 1e-5 * abs(search.first)
            best = search.best(GAINS[kind][1])
            if (
                node.depth >= fit.max_depth or node.rows < fit.min_rows or best is None or best.gain <= 0
                or max(search.high - search.first, search.first - search.low) <= near
            ):
                continue
            node.feature, node.threshold, node.gain = features[best.feature], best.threshold, best.gain
            sides = ((best.left_rows, best.left_sum), (search.rows - best.left_rows, search.total - best.left_sum))
            for child, (count, total_label) in enumerate(sides, 2 * number + 1):
                grown[i].nodes[child] = Node(child, node.depth + 1, int(count), total_label / count)
                if node.depth + 1 < fit.max_depth and count >= fit.min_rows:
                    level.append((i, child))
    return grown


def grow_tree(rows: DataFrame, features: Sequence[str], label: str, kind: str = "classification", max_depth: int = 5, min_samples_split: int = 20) -> Tree:
    """One tree over all rows, by the rules of ``grow_trees``."""
    return grow_trees(rows, features, label, [TreeFit(max_depth, min_samples_split)], kind)[0]


def tree_importance_rows(model_name: str, trees: Sequence[Tree], features: Sequence[str]) -> list[tuple]:
    """(model_name, feature, importance): per-tree importances averaged over the trees."""
    sums = {f: 0.0 for f in features}
    for t in trees:
        for f, v in t.importances(features).items():
            sums[f] += v
    return [(model_name, f, sums[f] / len(trees)) for f in features] if trees else []
