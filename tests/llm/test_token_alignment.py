"""Alignment of two vocabularies against a version that encodes whole texts and compares all ends."""

import hashlib
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest

from railbands.llm.token_alignment import Aligner, read_vocabularies, shared_groups, summarize_alignment
from tests.llm.helpers import clashing, documents, odd_texts, prose

TEXTS = [*odd_texts()[:-1], " leading and  double   spaces ", "tabs\tand\nbreaks \n here", "a▁b can't be spelled", "it's <|endoftext|> <s> <unk> 3.14",
         "no break   wide", " x \x1c y", "日本語のテキスト" * 40, "x" * 3000, *(prose(i, 30 * i) for i in range(12))]


def whole(aligner, text):
    """Ids and ends of a text encoded at once."""
    spelled = (" " + text).encode()
    a, b = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    sides = []
    for ids, table in ((a, aligner.bytes_a), (b, aligner.bytes_b)):
        if b"".join(table[i] for i in ids) != spelled:
            return None
        at, ends = 0, []
        for i in ids:
            at += len(table[i])
            ends.append((at, i))
        sides.append(ends)
    return sides


def by_comparing_all_ends(aligner, rows):
    links, out = {}, []
    for n, (doc, text) in enumerate(rows):
        sides = whole(aligner, text) if text else None
        if not sides:
            out.append([doc, 0, 0, 0, n, ""])
            links[n] = []
            continue
        a, b = sides
        at_end = dict(b)
        cuts = sorted({e for e, _ in a} & at_end.keys())
        members = [["", ""] for _ in cuts]
        for side, tokens in enumerate(sides):
            for e, i in tokens:
                group = members[bisect_left(cuts, e)]
                group[side] += f",{i}" if group[side] else str(i)
        groups = ["|".join(m) for m in members]
        links[n] = [(i, at_end[e]) for e, i in a if e in at_end]
        out.append([doc, len(a), len(b), len(cuts), n, hashlib.sha256(";".join(groups).encode()).hexdigest()])
    counts = Counter(p for found in links.values() for p in found)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return sorted([(doc, a, b, g, len(links[n]), sum(counts[p] == most[p[1]] for p in links[n]), sum(counts[p] for p in links[n]), sha)
                   for doc, a, b, g, n, sha in out], key=str)


@pytest.mark.parametrize("broadcast_pairs", [1_000_000, 0])
def test_equals_comparison_of_all_ends(spark, broadcast_pairs):
    vocabularies = read_vocabularies()
    rows = [*enumerate(TEXTS), (5, TEXTS[5]), (None, "row without an id")]
    found = summarize_alignment(clashing(documents(spark, rows)).repartition(3), *vocabularies, broadcast_pairs)
    assert sorted(map(tuple, found.collect()), key=str) == by_comparing_all_ends(Aligner(*vocabularies), rows)


def test_given_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    vocabularies = read_vocabularies()
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    rows = [r for r in rows if len(r[1] or "") < 20_000]
    found = summarize_alignment(documents(spark, rows), *vocabularies)
    assert sorted(map(tuple, found.collect()), key=str) == by_comparing_all_ends(Aligner(*vocabularies), rows)


def test_groups_are_the_smallest():
    assert shared_groups([], []) == []
    assert shared_groups([1, 3, 6], [2, 3, 4, 5, 6]) == [(0, 2, 0, 2), (2, 3, 2, 5)]
    assert shared_groups([3, 5, 9], [2, 4, 9]) == [(0, 3, 0, 3)]


def test_empty_table(spark):
    assert summarize_alignment(documents(spark, ["x"]).limit(0), *read_vocabularies()).collect() == []
