"""Removal of repeated passages against a version that compares every window of words."""

import random
from collections import Counter

import pytest

from railbands.llm.passages import remove_passages
from tests.llm.helpers import clashing, documents, odd_texts, prose


def by_every_window(rows, window):
    texts = [(i, (t or "").encode().split()) for i, t in rows]
    seen = Counter(tuple(w[p:p + window]) for _, w in texts for p in range(len(w) - window + 1))
    out = []
    for i, words in texts:
        gone = [False] * len(words)
        for p in range(len(words) - window + 1):
            if seen[tuple(words[p:p + window])] > 1:
                gone[p:p + window] = [True] * window
        out.append((i, len(words), sum(gone), b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode()))
    return sorted(out, key=str)


@pytest.mark.parametrize(("vocabulary", "window", "gram"), [(400, 12, 4), (3, 8, 3), (2, 10, 2), (1, 6, 3)])
def test_equals_comparison_of_every_window(spark, vocabulary, window, gram):
    pick = random.Random(vocabulary + window)
    passage = lambda n: [str(pick.randrange(vocabulary)) for _ in range(n)]
    shared = [passage(80) for _ in range(5)]
    rows = []
    for i in range(60):
        words = []
        for _ in range(pick.randint(0, 5)):
            at = pick.randint(0, 60)
            words += pick.choice(shared)[at:at + pick.randint(1, 60)] + passage(pick.choice([0, 1, 9]))
        rows.append((i, pick.choice([" ", "\n", "\t ", " "]).join(words)))
    # Near copies with one word changed, and copies.
    for i in range(60, 80):
        words = list(shared[0])
        words[pick.randrange(80)] = "changed"
        rows.append((i, " ".join(words)))
    rows += [(90, None), (91, ""), (92, "a " * 30), (93, "a b " * 30), (94, rows[5][1]), (5, rows[5][1]), (None, "x " * (window - 1))]
    found = remove_passages(documents(spark, rows).repartition(5), window=window, gram=gram)
    assert sorted(map(tuple, found.collect()), key=str) == by_every_window(rows, window)


def test_given_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, remove_passages(docs).collect()), key=str) == by_every_window(rows, 35)


def test_odd_rows_and_empty_table(spark):
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate([*odd_texts(), prose(1, 50), "no\x1cbreak  " + prose(1, 50)])]
    docs = clashing(documents(spark, rows))
    assert sorted(map(tuple, remove_passages(docs).collect()), key=str) == by_every_window(rows, 35)
    assert remove_passages(docs.limit(0)).collect() == []
