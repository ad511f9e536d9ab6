"""Embedding links against comparison of all pairs."""

import math
from collections import defaultdict

import numpy as np

from railbands.llm.embedding_links import linked_vectors
from tests.llm.helpers import clashing

SCHEMA = "vec_id long, embedding array<float>, label int"


def by_all_pairs(rows, cosine=0.98):
    result, groups = {i: (0, i) for i, _, _ in rows}, defaultdict(list)
    for i, v, label in rows:
        if label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v):
            groups[label, len(v)].append((i, v))
    for members in groups.values():
        members.sort()
        unit = np.array([v for _, v in members], np.float32).astype(float)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        near = unit @ unit.T >= cosine
        group = np.arange(len(members))
        while (new := np.where(near, group, len(members)).min(axis=1)).tolist() != group.tolist():
            group = new
        result |= {i: (int(near[k].sum()) - 1, members[group[k]][0]) for k, (i, _) in enumerate(members)}
    return result


def test_equals_all_pairs(spark):
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(40, 16))
    vectors = [centres[i % 40] + pick.normal(size=16) * 0.08 for i in range(500)] + [centres[0] * 3] * 30 + list(pick.normal(size=(300, 16)))
    rows = [(i, [float(x) for x in v], int(i % 7 == 0)) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [], 1), (902, [0.0] * 16, 1), (903, [float("nan")] * 16, 1), (904, [1.0, None], 1), (905, rows[0][1], None),
             (906, [1.0, 2.0], 1), (907, [2.0, 4.0], 1), (908, [float("inf"), 1.0], 1), (909, [-0.0] * 15 + [1e-30], 0)]
    df = clashing(spark.createDataFrame(rows, SCHEMA)).repartition(3)
    want = by_all_pairs(rows)
    for cell, block in ((2000, 8000), (60, 40)):  # one cell a label, and small cells in several blocks
        found = {r.vec_id: r for r in linked_vectors(df, cell_vectors=cell, block_vectors=block).collect()}
        got = {i: (r.n_links, r.component_id) for i, r in found.items()}
        assert got.keys() == want.keys() and all(r.kept == (i == r.component_id) for i, r in found.items())
        assert all(got[i] == (0, i) for i in (900, 901, 902, 903, 904, 905, 908, 909))
        total = sum(n for n, _ in want.values())
        assert 0.97 * total <= sum(n for n, _ in got.values()) <= total
        if cell == 2000:
            assert got == want
    assert linked_vectors(df.limit(0)).collect() == []


def test_links_across_many_cells(spark):
    pick = np.random.default_rng(5)
    single = pick.normal(size=(700, 64))
    single /= np.linalg.norm(single, axis=1, keepdims=True)
    near = lambda v, size: v + pick.normal(size=v.shape) * size / 8
    # Isolated pairs at a cosine of about 0.985, and a dense group of different near copies.
    vectors = np.concatenate([single, near(single, 0.174), near(np.repeat(single[:1], 700, axis=0), 0.12)])
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)]
    want = by_all_pairs(rows)
    got = {r.vec_id: r.n_links for r in linked_vectors(spark.createDataFrame(rows, SCHEMA), cell_vectors=15).collect()}
    for ids in (range(1, 700), range(1400, 2100)):
        assert 0.98 * sum(want[i][0] for i in ids) <= sum(got[i] for i in ids) <= sum(want[i][0] for i in ids)
