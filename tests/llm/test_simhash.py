"""Fingerprints and their groups against comparison of all pairs."""

import random

import numpy as np
from xxhash import xxh64_intdigest

from railbands.llm.components import connected_components
from railbands.llm.simhash import anchors, fingerprint, keep_one_of_each, linked_fingerprints, near_duplicate_groups
from tests.llm.helpers import clashing, documents, odd_texts, prose


def groups_of_all_pairs(values, bits):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= bits:
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {v: find(v) for v in values}


def test_close_fingerprints_always_share_an_anchor():
    pick = np.random.default_rng(1)
    a = pick.integers(0, 1 << 63, 2000, dtype=np.uint64) * np.uint64(2)
    b = a.copy()
    for _ in range(3):
        b ^= np.uint64(1) << pick.integers(0, 64, len(a), dtype=np.uint64)
    places = [set() for _ in range(2 * len(a))]
    for key, owner in zip(*anchors(np.r_[a, b]), strict=True):
        places[owner].add(key)
    assert all(places[i] & places[len(a) + i] for i in range(len(a)))


def test_links_join_what_all_pairs_join(spark):
    pick = random.Random(2)
    values = {0}
    for size in (1, 1, 1, 2, 5, 400):  # the last group is dense enough to be compared block by block
        centre = pick.getrandbits(63)
        values |= {centre ^ sum({1 << pick.randrange(12) for _ in range(3)}) for _ in range(size)}
    df = spark.createDataFrame([(v,) for v in values], "bits long").repartition(3)
    links = linked_fingerprints(df, 3)
    assert all((r.a ^ r.b).bit_count() <= 3 for r in links.collect())
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in values} == groups_of_all_pairs(values, 3)


def test_fingerprint_of_few_words():
    assert fingerprint(None) == fingerprint(" \x0b\t") == 0
    assert fingerprint("One  TWO") == xxh64_intdigest(b"one two", 42)
    hashes = [xxh64_intdigest(s, 42) for s in (b"a b c", b"b c d", b"c d \xc3\x89")]
    assert fingerprint("A b\nc D É") == sum(1 << i for i in range(64) if sum(h >> i & 1 for h in hashes) > 1.5)


def test_one_document_of_each_group_stays(spark):
    long = prose(1, 900).split()
    near = long.copy()
    near[450] = "changed"
    docs = clashing(documents(spark, [*odd_texts(), " ".join(long), " ".join(near), prose(2, 300)]))
    groups = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert groups[0] == groups[1] == groups[2] == 0 and groups[6] == 5 and groups[10] == 9 and groups[11] == 11
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([0, 3, 4, 5, 7, None, 9, 11], key=str)
    assert near_duplicate_groups(docs.limit(0)).collect() == []
