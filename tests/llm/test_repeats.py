"""Repeat removal against a version that compares every window."""

import hashlib
import random
from collections import Counter

import pytest

from railbands.llm.repeats import remove_repeats
from tests.llm.helpers import clashing, documents, odd_texts


def by_every_window(rows, window):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(b[p:p + window] for _, b in texts for p in range(len(b) - window + 1))
    out = []
    for i, b in texts:
        gone = bytearray(len(b))
        for p in range(len(b) - window + 1):
            if seen[b[p:p + window]] > 1:
                gone[p:p + window] = b"\1" * window
        runs = sum(1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1]))
        kept = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        out.append((i, len(b), sum(gone), runs, hashlib.sha256(kept).hexdigest(), kept))
    return sorted(out, key=str)


@pytest.mark.parametrize(("alphabet", "window", "reach", "block"), [("abcdefgh é", 40, 24, 4), ("ab", 40, 16, 16), ("ab", 24, 8, 3)])
def test_equals_comparison_of_every_window(spark, alphabet, window, reach, block):
    pick = random.Random(window + reach)
    passages = ["".join(pick.choice(alphabet) for _ in range(150)) for _ in range(4)]
    rows = []
    for i in range(50):
        parts = []
        for _ in range(pick.randint(0, 5)):
            at = pick.randint(0, 100)
            parts.append(pick.choice(passages)[at:at + pick.randint(1, 100)] + pick.choice(["", "q", "zz"]))
        rows.append((i, "".join(parts)))
    rows += [(90, None), (91, ""), (92, "a" * 200), (93, "ab" * 80), (94, rows[5][1]), (5, rows[5][1]), (None, "x" * (window - 1))]
    found = remove_repeats(documents(spark, rows).repartition(5), window=window, reach=reach, block=block)
    assert sorted(map(tuple, found.collect()), key=str) == by_every_window(rows, window)


def test_passages_that_end_near_cuts_between_parts(spark):
    pick = random.Random(8)
    letters = lambda n: "".join(pick.choice("abcdefgh") for _ in range(n))
    long = letters(3000)
    # Passages of little more than a window, around every cut of the long text.
    rows = [(0, long)] + [(i, letters(20) + long[at:at + 44] + letters(20)) for i, at in enumerate(range(150, 2900, 37), 1)]
    found = remove_repeats(documents(spark, rows), window=40, reach=24, block=4, part_bytes=200)
    assert sorted(map(tuple, found.collect()), key=str) == by_every_window(rows, 40)


def test_odd_rows_and_empty_table(spark):
    docs = clashing(documents(spark, odd_texts()))
    rows = {(r.doc_id, r.n_bytes): r for r in remove_repeats(docs).collect()}
    assert len(rows) == 9
    assert rows[4, 180_000].n_removed == 180_000  # one phrase over and over repeats itself
    assert rows[0, 0].kept_sha256 == hashlib.sha256(b"").hexdigest()
    assert rows[3, 4].kept == b"word"
    assert remove_repeats(docs.limit(0)).collect() == []
