"""Benchmark passages are found with words replaced, and nothing else is."""

import itertools
import random
import time

from railbands.llm.decontamination import (AGREEING, MASKS, STRETCH, SeedIndex, WordHashes, benchmark_overlaps, find_passages,
                                           remove_contaminated)
from tests.llm.helpers import clashing, documents, odd_texts, prose


def test_a_mask_fits_whichever_two_words_are_replaced():
    for gone in itertools.combinations(range(STRETCH), 2):
        assert any(not {at + place for place in mask} & set(gone) for mask in MASKS for at in range(STRETCH - mask[-1]))


def test_passages(spark):
    items = [prose(900 + i, 20) for i in range(5)]
    replaced = items[1].split()
    replaced[4] = replaced[9] = replaced[15] = "other"
    docs = clashing(documents(spark, [
        *odd_texts(), prose(1, 50) + " " + items[0].upper().replace(" ", "!! ") + " " + prose(2, 50), " ".join(replaced),
        " ".join(items[2].split()[:10]), items[3] + "\n" + items[4], " ".join(items[2].split()[7:])]))
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, ""), (9, "too short")], "item_id long, text string")
    want = {(9, 0), (10, 1), (12, 3), (12, 4), (13, 2)}
    for block in (1, 10_000):  # in several passes and in one
        rows = benchmark_overlaps(docs, benchmark, block_chars=block).collect()
        assert {(r.doc_id, r.item_id) for r in rows} == want and len(rows) == len(want)
        kept = remove_contaminated(docs, benchmark, block_chars=block)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} == {None, *range(9), 11} - {8}
    assert benchmark_overlaps(docs, benchmark.limit(0)).collect() == benchmark_overlaps(docs.limit(0), benchmark).collect() == []


def most_agreeing(text: list[str], item: list[str]) -> int:
    """The most agreeing words over every way to lay ``item`` on ``text`` that a mask hits."""
    best = 0
    for begin in range(-len(item), len(text)):
        equal = [0 <= begin + i < len(text) and text[begin + i] == word for i, word in enumerate(item)]
        if not any(all(equal[at + p] for p in mask) for mask in MASKS for at in range(len(item) - mask[-1])):
            continue
        covered = set()
        for at in range(max(0, -begin), min(len(item), len(text) - begin) - STRETCH + 1):
            if sum(equal[at:at + STRETCH]) >= AGREEING * STRETCH:
                covered |= set(range(at, at + STRETCH))
        best = max(best, sum(equal[i] for i in covered))
    return best


def test_repeated_words_equal_all_alignments():
    draw = random.Random(4)
    some = lambda most: [w for _ in range(draw.randrange(6)) for w in [draw.choice("abc")] * draw.randrange(1, most)]
    items = [some(12) for _ in range(12)]
    index = SeedIndex([(i, " ".join(item)) for i, item in enumerate(items)])
    texts = [some(20) for _ in range(40)]
    found = find_passages([" ".join(t) for t in texts], index, WordHashes())
    want = {(t, i, n) for t, text in enumerate(texts) for i, item in enumerate(items) if (n := most_agreeing(text, item))}
    assert set(found) == want and len(found) == len(want) > 20


def test_a_long_text_of_one_word_is_compared_in_seconds():
    index = SeedIndex([(0, "same " * 200), (1, "one two " * 100)])
    started = time.monotonic()
    assert find_passages(["same " * 500_000, "one two " * 100_000], index, WordHashes()) == [(0, 0, 200), (1, 1, 200)]
    assert time.monotonic() - started < 60
