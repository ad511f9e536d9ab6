"""Near-duplicate embeddings, found by search in a robust-pruned neighbour graph.

Equal vectors are joined first.  The others are placed in cells around pivots that lie well apart, so that a dense
group stays together.  Each vector is searched in its nearest cell, and found in every cell whose border is within
a margin.  The margin is measured: sampled vectors are compared with all others, and it covers nearly all links
found.  Inside a cell, overlapping shards are indexed one by one: each vector
keeps a pruned list of neighbours, without those that a closer neighbour already leads to.  The lists of all
shards are united into one flat graph.  A search walks greedily from the shards' medoids, then expands over all
neighbours within range.  Every link is verified in double precision.  Each cell checks its own recall on a
sample of queries and compares all its vectors where the graph misses too many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbands.llm.batches import map_batches
from railbands.llm.components import connected_components
from railbands.session import ensure_checkpoint_dir
from railbands.sources.tables import read_table

COSINE = 0.98
CELL_VECTORS = 2000
BLOCK_VECTORS = 8000  # cells with more vectors are searched block by block
MOST_PIVOTS = 4096
SHARD_VECTORS = 500
CANDIDATES, NEIGHBOURS, SPREAD = 32, 12, 1.2
WIDER = 0.03  # the search expands through vectors that are this much below the threshold
AUDITED, LEAST_RECALL = 32, 0.95
MARGIN_QUERIES, MARGIN_STEPS, CELL_RECALL = 2000, 40, 0.995
ROWS_AT_ONCE = 512


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision, whatever their magnitude."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))


def prune(near: np.ndarray) -> np.ndarray:
    """Pruned neighbour lists of one shard from its cosines, filled up with -1.

    The nearest candidate is kept, and candidates that are clearly closer to it than to the vector itself go;
    then the next nearest, and so on.
    """
    n = len(near)
    near = near.copy()
    np.fill_diagonal(near, -np.inf)
    count = min(CANDIDATES, n - 1)
    if count < 1:
        return np.full((n, NEIGHBOURS), -1)
    candidates = np.argpartition(-near, count - 1, axis=1)[:, :count]
    closeness = np.take_along_axis(near, candidates, axis=1)
    np.fill_diagonal(near, 1.0)
    gap = np.sqrt(np.maximum(2 - 2 * closeness, 0))
    alive, kept, rows = np.ones((n, count), bool), np.full((n, NEIGHBOURS), -1), np.arange(n)
    for k in range(NEIGHBOURS):
        best = np.where(alive, closeness, -np.inf).argmax(axis=1)
        some = alive.any(axis=1)
        picked = candidates[rows, best]
        kept[some, k] = picked[some]
        between = np.sqrt(np.maximum(2 - 2 * near[picked[:, None], candidates], 0))
        alive &= SPREAD * between > gap
        alive[rows, best] = False
    return kept


class FlatGraph:
    """The united neighbour lists of overlapping shards over unit vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        n = len(vectors)
        count = -(-n // SHARD_VECTORS)
        pivots = vectors[np.linspace(0, n - 1, count).astype(int)]
        nearest = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :2]
        lists, self.medoids = [], []
        for shard in range(count):
            members = np.flatnonzero((nearest == shard).any(axis=1))
            # A crowded shard is indexed part by part; the parts meet in the other shards and by reverse links.
            for part in np.array_split(members, max(1, -(-len(members) // (4 * SHARD_VECTORS)))):
                if len(part):
                    own = vectors[part]
                    self.medoids.append(part[(own @ own.mean(axis=0)).argmax()])
                    kept = prune(own @ own.T)
                    at, k = np.nonzero(kept >= 0)
                    lists.append(np.c_[part[at], part[kept[at, k]]])
        edges = np.concatenate(lists)
        edges = np.unique(np.concatenate([edges, edges[:, ::-1]]), axis=0)
        self.starts = np.searchsorted(edges[:, 0], np.arange(n + 1))
        self.targets = edges[:, 1]

    def around(self, nodes: np.ndarray) -> np.ndarray:
        """The different neighbours of ``nodes``."""
        low, count = self.starts[nodes], self.starts[nodes + 1] - self.starts[nodes]
        at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.unique(self.targets[at])

    def within(self, query: int, cosine: float) -> np.ndarray:
        """Nodes found with at least ``cosine`` to node ``query``, itself left out."""
        vector = self.vectors[query]
        closeness = self.vectors[self.medoids] @ vector
        at, best = self.medoids[int(closeness.argmax())], closeness.max()
        while True:
            near = self.around(np.array([at]))
            closeness = self.vectors[near] @ vector if len(near) else np.array([-1.0])
            if closeness.max() <= best:
                break
            at, best = near[int(closeness.argmax())], closeness.max()
        seen = np.zeros(len(self.vectors), bool)
        front = np.unique([at, query])
        seen[front] = True
        found = [front[self.vectors[front] @ vector >= cosine]]
        while len(front):
            front = self.around(front)
            front = front[~seen[front]]
            seen[front] = True
            closeness = self.vectors[front] @ vector
            found.append(front[closeness >= cosine])
            front = front[closeness >= cosine - WIDER]
        found = np.concatenate(found)
        return found[found != query]


def linked_in_cell(vectors: np.ndarray, queries: np.ndarray, cosine: float) -> Iterator[tuple[int, np.ndarray]]:
    """``(query, linked vectors)`` for the given row numbers of unit ``vectors``."""
    graph = FlatGraph(vectors)
    sample = queries[np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)] if len(queries) else queries
    known = found = 0
    for q in sample:
        known += int((vectors @ vectors[q] >= cosine).sum()) - 1
        found += len(graph.within(q, cosine))
    for q in queries:
        if found >= LEAST_RECALL * known:
            yield q, graph.within(q, cosine)
        else:
            near = np.flatnonzero(vectors @ vectors[q] >= cosine)
            yield q, near[near != q]


def lying_apart(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """The unit ``vectors`` without those that have ``cosine`` or more to an earlier one that stays."""
    kept = np.empty_like(vectors)
    count = 0
    for v in vectors:
        if not count or (kept[:count] @ v).max() < cosine:
            kept[count] = v
            count += 1
    return kept[:count]


def beyond_borders(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivot of each unit vector, and its distance from the border of every pivot's cell.

    A vector at most ``d`` away from one in another cell is at most ``d`` away from the border between them.
    """
    near = vectors @ pivots.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * (pivots[home] @ pivots.T), 1e-12))
    return home, (near.max(axis=1, keepdims=True) - near) / apart


def alike(labels: list, vectors: list) -> Iterator[tuple[tuple[int, int], np.ndarray, np.ndarray]]:
    """``(label and length, row numbers, unit vectors)`` in pieces of bounded size."""
    groups: dict[tuple[int, int], list[int]] = {}
    for i, (label, vector) in enumerate(zip(labels, vectors, strict=True)):
        groups.setdefault((label, len(vector)), []).append(i)
    for key, rows in groups.items():
        for at in range(0, len(rows), ROWS_AT_ONCE):
            piece = rows[at:at + ROWS_AT_ONCE]
            yield key, np.array(piece), unit(np.array([vectors[i] for i in piece]))


def covering_margin(distinct: DataFrame, total: int, centres: dict[tuple[int, int], np.ndarray], cosine: float) -> float:
    """The distance from a border within which nearly all links across it end.

    Sampled vectors are compared with all others of their label.  No link reaches further than two linked
    vectors can be apart, so that distance is taken where the sample has no links.
    """
    farthest = float(np.sqrt(2 - 2 * cosine))
    sample = drawn(distinct, MARGIN_QUERIES / total, 1)
    queries = {}
    for key, rows, units in alike([r.label for r in sample], [r.vector for r in sample]):
        if key in centres:
            queries.setdefault(key, []).append((rows, np.array([sample[i].rep for i in rows]), units, beyond_borders(units, centres[key])[0]))
    queries = {key: [np.concatenate(c) for c in zip(*parts, strict=True)] for key, parts in queries.items()}

    def work(batches: Iterator[list]) -> Iterator[list]:
        for reps, labels, vectors in batches:
            reps, counts = reps.to_numpy(), {}
            for key, rows, units in alike(labels.to_pylist(), vectors.to_pylist()):
                if key not in queries:
                    continue
                numbers, own, asked, homes = queries[key]
                at, q = np.nonzero((units @ asked.T >= cosine) & (reps[rows][:, None] != own))
                steps = np.ceil(beyond_borders(units, centres[key])[1][at, homes[q]] / farthest * MARGIN_STEPS - 1e-9)
                pairs, n = np.unique(np.c_[numbers[q], np.clip(steps, 0, MARGIN_STEPS).astype(int)], axis=0, return_counts=True)
                for (number, step), k in zip(pairs.tolist(), n.tolist(), strict=True):
                    counts[number, step] = counts.get((number, step), 0) + k
            if counts:
                yield [[c[0] for c in counts], [c[1] for c in counts], list(counts.values())]

    links = np.zeros((len(sample), MARGIN_STEPS + 1))
    found = map_batches(distinct.select("rep", "label", "vector"), work, {"query": "int", "step": "int", "n": "bigint"})
    for row in found.groupBy("query", "step").agg(F.sum("n").alias("n")).collect():
        links[row.query, row.step] = row.n
    links = links[links.any(axis=1)].cumsum(axis=1)
    if not len(links):
        return farthest
    # Both the mean over vectors and the share of all links count: dense groups have most links, but few vectors may.
    recall = np.minimum((links / links[:, -1:]).mean(axis=0), links.sum(axis=0) / links[:, -1].sum())
    return farthest * int((recall >= CELL_RECALL).argmax()) / MARGIN_STEPS


def drawn(distinct: DataFrame, share: float, seed: int) -> list:
    """About ``share`` of the vectors, chosen by hash, in the order of their ids."""
    part = distinct.where(F.pmod(F.xxhash64("rep", F.lit(seed)), F.lit(1_000_000_000)) < int(min(share, 1.0) * 1_000_000_000))
    return sorted(part.select("rep", "label", "vector").collect(), key=lambda r: (r.rep, r.label))


def place_in_cells(distinct: DataFrame, cell_vectors: int, cosine: float) -> DataFrame:
    """The cells of each vector, ``home`` marking the nearest.

    Pivots are drawn by hash, one for every ``cell_vectors`` vectors, up to a fixed number that bounds what
    every task must hold.  Two that could link with one vector are too close, and only one of them stays; larger
    cells are searched block by block later.
    """
    total = max(1, distinct.count())
    pivots: dict[tuple[int, int], list] = {}
    for row in drawn(distinct, min(total / cell_vectors, MOST_PIVOTS) / total, 0):
        pivots.setdefault((row.label, len(row.vector)), []).append(row.vector)
    centres = {key: lying_apart(unit(np.array(rows)), 2 * cosine ** 2 - 1) for key, rows in pivots.items()}
    centres = {key: own for key, own in centres.items() if len(own) > 1}
    margin = covering_margin(distinct, total, centres, cosine) if centres else 0.0

    def work(batches: Iterator[list]) -> Iterator[list]:
        for reps, labels, copies, vectors in batches:
            reps, copies, vectors = reps.to_pylist(), copies.to_pylist(), vectors.to_pylist()
            for (label, width), rows, units in alike(labels.to_pylist(), vectors):
                home, at, cells = np.zeros(len(rows), int), np.arange(len(rows)), np.zeros(len(rows), int)
                if (label, width) in centres:
                    home, beyond = beyond_borders(units, centres[label, width])
                    at, cells = np.nonzero(beyond <= margin + 1e-9)
                yield list(zip(*[(reps[rows[i]], label, width, c, bool(c == home[i]), copies[rows[i]], vectors[rows[i]])
                                 for i, c in zip(at.tolist(), cells.tolist(), strict=True)], strict=True))

    return map_batches(distinct.select("rep", "label", "copies", "vector"), work,
                       {"rep": "bigint", "label": "bigint", "width": "int", "cell": "int", "home": "boolean", "copies": "bigint",
                        "vector": "array<double>"})


def linked_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   cosine: float = COSINE, cell_vectors: int = CELL_VECTORS, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every vector.

    Vectors with equal labels link at a cosine of at least ``cosine``.  ``n_links`` counts the other vectors
    linked directly, ``component_id`` is the smallest id reachable over links, and ``kept`` marks the vector
    with that id.  NULL labels and vectors that are NULL, empty, zero, or hold NULL or non-finite numbers link with
    nothing.  Repeated rows are linked copies; vectors of different lengths never link; other columns are
    ignored; an empty table gives no rows.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(label_col).cast("bigint").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    usable = F.coalesce(F.col("label").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0), F.lit(False))
    distinct = (rows.where(usable).groupBy("label", "vector")
                .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")).where("rep is not null").checkpoint())
    placed = place_in_cells(distinct, cell_vectors, cosine).checkpoint()
    cell = ["label", "width", "cell"]
    # Every pair of a cell's blocks meets once: row block i searches among row block j.
    blocks = placed.groupBy(cell).agg(F.ceil(F.count("*") / block_vectors).cast("int").alias("blocks"))
    numbered = placed.join(blocks, cell).withColumn("own", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    meets = F.array_distinct(F.concat(F.transform(every, lambda j: F.struct(F.col("own").alias("i"), j.alias("j"))),
                                      F.transform(every, lambda i: F.struct(i.alias("i"), F.col("own").alias("j")))))
    spread = numbered.withColumn("meet", F.explode(meets)).select(
        *cell, "meet.i", "meet.j", "rep", "copies", "vector", (F.col("home") & (F.col("own") == F.col("meet.i"))).alias("asks"),
        (F.col("own") == F.col("meet.j")).alias("answers"))

    def search(table):
        import pyarrow as pa

        order = np.argsort(table["rep"].to_numpy(), kind="stable")
        reps, copies, asks, answers = (table[c].to_numpy()[order] for c in ("rep", "copies", "asks", "answers"))
        data = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(reps), -1)[order]
        root = np.arange(len(reps))
        queries, links = np.flatnonzero(asks), []
        for q, near in linked_in_cell(unit(data), queries, cosine):
            near = near[answers[near]]
            links.append(int(copies[near].sum()))
            joined = np.unique(root[np.r_[near, q]])
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
        count = np.zeros(len(reps), np.int64)
        count[queries] = links
        told = asks | (root != np.arange(len(reps)))
        return pa.table({"rep": reps[told], "links": count[told], "joined": reps[root[told]]})

    found = spread.groupBy(*cell, "i", "j").applyInArrow(search, "rep bigint, links bigint, joined bigint").checkpoint()
    groups = connected_components(found.select(F.col("rep").alias("a"), F.col("joined").alias("b")))
    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    known = (distinct.join(counts, "rep", "left").join(groups.withColumnRenamed("node", "rep"), "rep", "left")
             .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "rep").alias("component_id")))
    return (rows.withColumn("vector", F.when(usable, F.col("vector"))).join(known, ["label", "vector"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many near duplicates every embedding has, and the group that it belongs to."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"))
