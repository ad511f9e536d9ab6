"""Removal of benchmark passages from training text, found by spaced seeds.

Documents and benchmark items are compared as sequences of words.  Fixed masks pick some word positions of a
short span and ignore the others; the picked words are hashed, and equal hashes of a document and an item are
hits.  So a passage is found although words in it were replaced.  Around each hit the two sequences are laid
side by side, and the passage counts if a long enough stretch agrees in enough positions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbands.llm.batches import keep_rows, keyed_texts, map_batches
from railbands.sources.tables import read_table

STRETCH = 13  # words side by side that make a passage
AGREEING = 0.8  # share of them that must be equal
# Each mask lists the positions that are hashed.  Whichever two of thirteen words are replaced, one mask fits.
MASKS = ((0, 1, 3, 7, 8, 9), (0, 1, 2, 3, 5, 6))
BLOCK_CHARS = 20_000_000  # benchmark text compared in one pass over the documents
WORDS_AT_ONCE = 500_000
WORD_CACHE = 500_000
HITS_AT_ONCE = 1_000_000
CELLS_AT_ONCE = 2_000_000  # word pairs compared at once
ITEM_STEP = 1 << 36  # more than any number of words held, so that an item and a place fit in one number

WORD = re.compile(r"\w+")
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a limit."""

    def __missing__(self, word: str) -> int:
        from xxhash import xxh64_intdigest

        value = xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        if len(self) < WORD_CACHE and len(word) <= 64:
            self[word] = value
        return value


def hash_words(text: str, known: WordHashes) -> np.ndarray:
    words = WORD.findall(text.lower())
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """The hash of the picked words at every position where the mask fits."""
    n = len(words) - mask[-1]
    if n <= 0:
        return np.empty(0, np.uint64)
    value = np.zeros(n, np.uint64)
    for place in mask:
        value += words[place:place + n]
        value *= MIX
        value ^= value >> np.uint64(29)
    return value


class SeedIndex:
    """The seeds of a block of benchmark items, sorted, with a bit table that turns away most other hashes."""

    def __init__(self, items: list[tuple[int, str]]):
        known = WordHashes()
        self.ids = [i for i, _ in items]
        self.words = [hash_words(text, known) for _, text in items]
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        self.tables = []
        for mask in MASKS:
            own = [seeds(w, mask) for w in self.words]
            hashes = np.concatenate([*own, np.empty(0, np.uint64)])
            item = np.repeat(np.arange(len(own)), [len(s) for s in own])
            place = np.concatenate([np.arange(len(s)) for s in own] + [np.empty(0, np.int64)])
            order = np.argsort(hashes, kind="stable")
            hashes, item, place = hashes[order], item[order], place[order].astype(np.int64)
            # A seed at neighbouring places of an item, as in repeated words, is one entry.
            new = np.ones(len(hashes), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (item[1:] != item[:-1]) | (place[1:] != place[:-1] + 1)
            last = np.roll(new, -1)
            bits = np.zeros(1 << 22, bool)
            bits[(hashes >> np.uint64(42)).astype(np.int64)] = True
            self.tables.append((hashes[new], item[new], place[new], place[last], bits))

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs ``(item number, where the item would begin in words)`` of all hits, in order."""
        lows, highs = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for mask, (hashes, item, first, last, bits) in zip(MASKS, self.tables, strict=True):
            own = seeds(words, mask)
            at = np.flatnonzero(bits[(own >> np.uint64(42)).astype(np.int64)])
            low = np.searchsorted(hashes, own[at], "left")
            count = np.searchsorted(hashes, own[at], "right") - low
            # Repeated words give many hits for few places, so hits are merged in parts of bounded size.
            total = np.cumsum(count)
            cuts = np.searchsorted(total, np.arange(HITS_AT_ONCE, total[-1] if len(total) else 0, HITS_AT_ONCE))
            for part in np.split(np.arange(len(at)), np.unique(cuts)):
                n = count[part]
                entry = np.repeat(low[part], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                base = item[entry] * ITEM_STEP + ITEM_STEP // 2 + np.repeat(at[part], n)
                begin, end = merge_ranges(base - last[entry], base - first[entry])
                lows.append(begin)
                highs.append(end)
        low, high = merge_ranges(np.concatenate(lows), np.concatenate(highs))
        n = high - low + 1
        places = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return places // ITEM_STEP, places % ITEM_STEP - ITEM_STEP // 2


def merge_ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ranges without overlap that hold the same numbers as the ranges from ``low`` to ``high``."""
    order = np.argsort(low)
    low, high = low[order], np.maximum.accumulate(high[order])
    new = np.ones(len(low), bool)
    new[1:] = low[1:] > high[:-1]
    return low[new], high[np.roll(new, -1)]


def agreeing_words(document: np.ndarray, item: np.ndarray, begins: np.ndarray, stretch: int, agreeing: float) -> int:
    """The most words that agree in the stretches that pass, with ``item`` laid on ``document`` from one of ``begins`` on."""
    best, size = 0, len(item)
    if size < stretch:
        return best
    rows = max(1, CELLS_AT_ONCE // size)
    for start in range(0, len(begins), rows):
        place = begins[start:start + rows, None] + np.arange(size)
        inside = (place >= 0) & (place < len(document))
        equal = inside & (document[np.clip(place, 0, len(document) - 1)] == item)
        total = np.zeros((len(place), size + 1), np.int32)
        np.cumsum(equal, axis=1, out=total[:, 1:])
        good = (total[:, stretch:] - total[:, :-stretch] >= agreeing * stretch) & inside[:, :size - stretch + 1] & inside[:, stretch - 1:]
        if good.any():
            covered = np.zeros((len(place), size + 1), np.int32)
            covered[:, :good.shape[1]] += good
            covered[:, stretch:] -= good
            best = max(best, int((equal & (np.cumsum(covered, axis=1)[:, :-1] > 0)).sum(axis=1).max()))
    return best


def find_passages(texts: list[str | None], index: SeedIndex, known: WordHashes, stretch: int = STRETCH,
                  agreeing: float = AGREEING) -> list[tuple[int, int, int]]:
    """``(text number, item number, agreeing words)`` of all passages in ``texts``."""
    found, held, size, first = [], [], 0, 0
    for row, text in enumerate(texts):
        held.append(hash_words(text or "", known))
        size += len(held[-1])
        if size < WORDS_AT_ONCE and row + 1 < len(texts):
            continue
        # The texts held are searched as one; a hit belongs to those that the item would touch.
        ends = np.cumsum([len(h) for h in held])
        item, begin = index.hits(np.concatenate(held))
        from_text = np.searchsorted(ends, np.maximum(begin, 0), "right")
        to_text = np.searchsorted(ends, np.minimum(begin + index.sizes[item], ends[-1]) - 1, "right")
        n = to_text - from_text + 1
        at = np.repeat(from_text, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        item, begin = np.repeat(item, n), np.repeat(begin, n)
        order = np.lexsort((at, item))
        item, begin, at = item[order], begin[order], at[order]
        groups = np.flatnonzero((np.diff(item) != 0) | (np.diff(at) != 0)) + 1
        for group in np.split(np.arange(len(item)), groups) if len(item) else []:
            i, t = int(item[group[0]]), int(at[group[0]])
            document = held[t]
            if len(document) >= stretch and (words := agreeing_words(
                    document, index.words[i], begin[group] - (ends[t] - len(document)), stretch, agreeing)):
                found.append((first + t, i, words))
        held, size, first = [], 0, row + 1
    return found


def benchmark_blocks(benchmark: DataFrame, id_col: str, text_col: str, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks of about ``block_chars`` characters, one block in memory at a time."""
    block, size = [], 0
    for row in keyed_texts(benchmark, id_col, text_col).where("text is not null").distinct().toLocalIterator():
        block.append((row.doc_id, row.text))
        size += len(row.text)
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text", stretch: int = STRETCH,
                       agreeing: float = AGREEING, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``(doc_id, item_id, words)`` for every benchmark item of which a document holds a passage.

    ``words`` counts the agreeing words.  A passage is ``stretch`` words in a row of which the share
    ``agreeing`` is equal and in place; texts with fewer words hold none, so NULL and empty texts never match.
    Repeated rows are reported once each; NULL ids are kept; other columns are ignored; an empty table on
    either side gives no rows.  The benchmark is compared in blocks of bounded size, each in one pass.
    """
    def search(block: list[tuple[int, str]]) -> DataFrame:
        index = SeedIndex(block)

        def work(batches: Iterator[list]) -> Iterator[list]:
            known = WordHashes()
            for ids, texts in batches:
                ids = ids.to_pylist()
                rows = [(ids[row], index.ids[item], n)
                        for row, item, n in find_passages(texts.to_pylist(), index, known, stretch, agreeing)]
                if rows:
                    yield list(zip(*rows, strict=True))

        return map_batches(keyed_texts(docs, id_col, text_col), work,
                           {"doc_id": "bigint", "item_id": "bigint", "words": "bigint"})

    found = None
    for block in benchmark_blocks(benchmark, item_id_col, item_text_col, block_chars):
        part = search(block)
        found = part if found is None else found.unionByName(part)
    return found if found is not None else search([])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                        item_text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The rows of ``docs`` that hold no passage of a benchmark item, with all their columns."""
    for block in benchmark_blocks(benchmark, item_id_col, item_text_col, block_chars):
        def judge(index: SeedIndex = SeedIndex(block)):
            known = WordHashes()

            def verdicts(texts: list) -> list[bool]:
                leaked = {row for row, _, _ in find_passages(texts, index, known)}
                return [row not in leaked for row in range(len(texts))]

            return verdicts

        docs = keep_rows(docs, text_col, judge)
    return docs


def leaked_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the items and the number of agreeing words."""
    found = benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"), F.sum("words").alias("words"))
