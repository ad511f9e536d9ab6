"""The prefix trie against one built from whole prefixes."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from railbands.llm.prefix_trie import SlotTable, prefix_trie

SCHEMA = "conv_id long, position long, role string, text string"


def by_whole_prefixes(rows):
    turns = defaultdict(list)
    for conv, at, role, text in rows:
        if conv is not None:
            turns[conv] += [] if at is None else [(at, (role is not None, role or ""), (text is not None, text or ""))]
    convs = {c: tuple((r[1], t[1]) for _, r, t in sorted(found)) for c, found in turns.items()}
    members = defaultdict(list)
    for c in sorted(convs):
        for d in range(len(convs[c]) + 1):
            members[convs[c][:d]].append(c)
    out = []
    for node, held in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in held if convs[c] == node)
        out.append((held[0], len(node), members[node[:-1]][0] if node else None, len(held), sum(len(n) == len(node) + 1 for n in below),
                    len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize(("convs", "texts"), [(1, 1), (40, 1), (150, 2), (150, 30)])
def test_equals_whole_prefixes(spark, convs, texts):
    pick = random.Random(convs + texts)
    # Made-up turns; the first one is the same for most conversations.
    rows = [(c, None, None, None) for c in range(convs)]
    for c in range(convs):
        rows += [(c, t, "user" if t % 2 == 0 else "assistant", "hello" if t == 0 and c % 9 else f"é{pick.randrange(texts)}")
                 for t in range(pick.randint(0, 5))]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert sorted(map(tuple, found), key=str) == by_whole_prefixes(rows)


def test_odd_rows_and_empty_table(spark):
    rows = [(1, 5, None, None), (1, 5, "", ""), (1, 7, "user", "x" * 100_000), (2, 0, "a", "b"), (2, 0, "a", "b"), (3, 0, "ab", ""), (-1, 0, "", None),
            (None, 0, "user", "no conversation"), (4, None, None, None), (4, None, None, None), (5, 1, "user", "b"), (5, 1, "user", "a")]
    turns = spark.createDataFrame(rows, SCHEMA).withColumns({"node": F.lit("x"), "depth": F.lit(None).cast("string")})
    assert sorted(map(tuple, prefix_trie(turns).collect()), key=str) == by_whole_prefixes(rows)
    assert prefix_trie(turns.limit(0)).collect() == []


def test_every_key_has_its_own_slot():
    keys = np.random.default_rng(1).integers(-1 << 62, 1 << 62, 5000)
    table = SlotTable(keys, np.zeros(5000, np.int64))
    assert sorted(table.slots) == list(range(5000))
    assert (table.find(keys, np.zeros(5000, np.int64)) == table.slots).all()
    assert (table.find(keys, np.ones(5000, np.int64)) == -1).all()
    with pytest.raises(ValueError):
        SlotTable(np.zeros(2, np.int64), np.zeros(2, np.int64))
