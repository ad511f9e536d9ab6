"""Gradient-boosted decision trees for tables of any length with a few numbers per row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbands.llm.batches import map_batches
from railbands.llm.labelled import sigmoid


LOCAL_ROWS = 200_000  # a table up to this length is fetched once instead of being read for each level of each tree


def matrix(numbers: pa.Array) -> np.ndarray:
    """An Arrow array of lists of equal length as rows of numbers."""
    return numbers.flatten().to_numpy(zero_copy_only=False).reshape(len(numbers), -1)


class BoostedTrees:
    """A sum of shallow trees fitted to the log loss.  A tree is an array of splits in heap order."""

    def __init__(self, depth: int = 3, rounds: int = 40, rate: float = 0.2, bins: int = 32, ridge: float = 1.0):
        self.depth, self.rounds, self.rate, self.bins, self.ridge = depth, rounds, rate, bins, ridge
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.start = 0.0

    def fit(self, table: DataFrame, local_rows: int = LOCAL_ROWS) -> BoostedTrees:
        """Fit to every row of ``table(numbers, label, weight)``.

        A large table stays in Spark: only sums for every node, column and bin reach the driver, whatever its length."""
        table = table.select("numbers", "label", "weight")
        count, width, total, ones = table.agg(F.count("*"), F.max(F.size("numbers")), F.sum("weight"),
                                              F.sum(F.col("weight") * F.col("label"))).first()
        if not width:
            return self
        parts = [i / self.bins for i in range(1, self.bins)]
        edges = [np.unique(e) for e in table.agg(*[F.percentile_approx(F.col("numbers")[i], parts) for i in range(width)]).first()]
        self.start = float(np.log((ones + 1) / (total - ones + 1)))
        fetched = [b.columns for b in table.toArrow().to_batches() if b.num_rows] if count <= local_rows else None
        for _ in range(self.rounds):
            size = 2 ** self.depth
            feature, limit, value = np.zeros(size, int), np.full(size, np.inf), np.zeros(size)
            for level in range(self.depth):
                for at, sums in enumerate(self._sums(table, fetched, edges, feature, limit, level), 2 ** level):
                    g, h = np.cumsum(sums, axis=1).transpose(2, 0, 1)
                    all_g, all_h = g[0, -1], h[0, -1]
                    gain = (g ** 2 / (h + self.ridge) + (all_g - g) ** 2 / (np.maximum(all_h - h, 0) + self.ridge)
                            - all_g ** 2 / (all_h + self.ridge))
                    # The last bin of a column has no upper edge.
                    gain[np.arange(self.bins) >= np.array([[len(e)] for e in edges])] = 0
                    f, cut = np.unravel_index(gain.argmax(), gain.shape)
                    left_g, left_h = all_g, all_h
                    if gain[f, cut] > 1e-6:
                        feature[at], limit[at] = f, edges[f][cut]
                        left_g, left_h = g[f, cut], h[f, cut]
                    if level == self.depth - 1:
                        leaf = 2 * at - size
                        value[leaf] = self.rate * left_g / (left_h + self.ridge)
                        value[leaf + 1] = self.rate * (all_g - left_g) / (max(all_h - left_h, 0) + self.ridge)
            self.trees.append((feature, limit, value))
        return self

    def _sums(self, table: DataFrame, fetched: list[list] | None, edges: list[np.ndarray], feature: np.ndarray,
              limit: np.ndarray, level: int) -> np.ndarray:
        """Slope and bend of the loss, summed by node of a level, column and bin; from ``fetched`` batches if there are any."""
        nodes = 2 ** level

        def work(batches: Iterator[list]) -> Iterator[list]:
            sums = np.zeros((nodes, len(edges), self.bins, 2))
            for numbers, labels, weights in batches:
                rows, weight = matrix(numbers), weights.to_numpy()
                p = self.predict(rows)
                slope, bend = weight * (labels.to_numpy() - p), weight * p * (1 - p)
                node, every = np.ones(len(rows), int), np.arange(len(rows))
                for _ in range(level):
                    node = 2 * node + (rows[every, feature[node]] > limit[node])
                for f, e in enumerate(edges):
                    place = (node - nodes) * self.bins + np.searchsorted(e, rows[:, f], "left")
                    for k, s in enumerate((slope, bend)):
                        sums[:, f, :, k] += np.bincount(place, s, nodes * self.bins).reshape(nodes, self.bins)
            yield [[sums.ravel().tolist()]]

        found = ([r.sums for r in map_batches(table, work, {"sums": "array<double>"}).collect()] if fetched is None
                 else [sums for (sums,), in work(iter(fetched))])
        return np.sum(found, axis=0).reshape(nodes, len(edges), self.bins, 2)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for every row."""
        raw = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for feature, limit, value in self.trees:
            node = np.ones(len(rows), int)
            for _ in range(self.depth):
                node = 2 * node + (rows[every, feature[node]] > limit[node])
            raw += value[node - 2 ** self.depth]
        return sigmoid(raw)
