"""Removal of passages that repeat anywhere in a corpus, word by word, by compacting a De Bruijn graph.

The edges of the graph are the ``window`` consecutive words that a passage must have to count; two edges meet where
all but one of their words overlap.  Very few edges of a corpus repeat, so edges travel in runs: neighbouring ones
share a seed, the smallest of the hashed grams in them, and equal edges have equal seeds.

1. Runs whose seed occurs once are dropped.
2. A run that other texts have as a whole stays whole.  Where runs with one seed differ, the path branches inside
   them, and they come apart into single edges.
3. Where all copies of a run are followed by copies of one other run, and all of those follow it, the path does not
   branch: a join of the runs with their successors compacts them into one long path.
4. The words at the source of every path and of every single edge are hashed, and only those that occur at two
   places or more are repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from railbands.llm.batches import map_batches, stored
from railbands.session import ensure_checkpoint_dir
from railbands.sources.tables import read_table

WINDOW = 35
GRAM = 10  # words of a seed

_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
RUNS = {"text_key": "bigint", "begin": "int", "n": "int", "seed": "bigint", "whole": "bigint"}


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class WordRanges:
    """Hashes of any ranges of words of a text, each in constant time, from running sums."""

    def __init__(self):
        self.powers = self.inverses = np.ones(1, np.uint64)

    def read(self, words: list[bytes]) -> WordRanges:
        n = len(words) + 1
        if len(self.powers) < n:
            steps = np.full((2, 1 << n.bit_length()), [[_BASE], [_INVERSE]], np.uint64)
            steps[:, 0] = 1
            self.powers, self.inverses = np.cumprod(steps, axis=1, dtype=np.uint64)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(np.fromiter(map(xxh64_intdigest, words), np.uint64, n - 1) * self.powers[:n - 1], out=self.sums[1:])
        return self

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[begin]) * self.inverses[begin])


def edge_runs(hashes: WordRanges, n_words: int, window: int = WINDOW, gram: int = GRAM) -> np.ndarray:
    """Columns ``(first edge, edges, seed, hash of all words)`` for the runs of edges of a text that share a seed."""
    start = np.arange(n_words - gram + 1)
    grams = hashes.of(start, start + gram)
    # The place in the low bits makes the leftmost of equal grams the smallest.
    least = (grams & ~np.uint64(0xFFFFFFFF)) | start.astype(np.uint64)
    reach, width = window - gram + 1, 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.r_[0, np.flatnonzero(np.diff(place)) + 1]
    after = np.r_[first[1:], len(place)]
    return np.stack([first, after - first, grams[place[first]].view(np.int64), hashes.of(first, after - 1 + window).view(np.int64)])


def packed(df: DataFrame) -> DataFrame:
    """``df`` with the texts of its last column compressed one by one, since shuffles carry whole texts."""
    def work(batches: Iterator[list]) -> Iterator[list]:
        pack = zstandard.ZstdCompressor().compress
        for *others, data in batches:
            yield [*others, [pack(t) for t in data.to_pylist()]]

    return map_batches(df, work, df.schema)


def find_runs(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """The runs of edges of ``texts(text_key, data)``."""
    def work(batches: Iterator[list]) -> Iterator[list]:
        hashes = WordRanges()
        for keys, data in batches:
            owners, parts = [], []
            for key, text in zip(keys.to_pylist(), data.to_pylist(), strict=True):
                words = text.split()
                if len(words) >= window:
                    parts.append(edge_runs(hashes.read(words), len(words), window, gram))
                    owners.append(np.full(parts[-1].shape[1], key))
            if parts:
                first, n, seed, whole = np.concatenate(parts, axis=1)
                yield [np.concatenate(owners), first.astype(np.int32), n.astype(np.int32), seed, whole]

    return map_batches(texts, work, RUNS)


def compact_paths(runs: DataFrame) -> DataFrame:
    """``(whole)``: the runs that continue a path, since they follow one other run wherever that or they occur.

    ``runs(text_key, begin, n, whole)`` are those that repeat as a whole."""
    here = Window.partitionBy("text_key").orderBy("begin")
    before = F.when(F.lag(F.col("begin") + F.col("n")).over(here) == F.col("begin"), F.lag("whole").over(here))
    after = F.when(F.lead("begin").over(here) == F.col("begin") + F.col("n"), F.lead("whole").over(here))
    ends = runs.select("whole", before.alias("before"), after.alias("after"))
    only = lambda c: F.when((F.count(c) == F.count("*")) & (F.min(c) == F.max(c)), F.min(c)).alias(c)
    nodes = ends.groupBy("whole").agg(only("before"), only("after")).checkpoint()
    leads = nodes.where("after is not null").select(F.col("whole").alias("before"), F.col("after").alias("whole"))
    return nodes.where("before is not null").join(leads, ["whole", "before"]).select("whole")


def repeated_passages(texts: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """``(text_key, begin, end)``: ranges of words of ``texts(text_key, data)`` that repeat; they may overlap.

    Rows with equal text keys are copies of one text, whose words then repeat all."""
    runs = stored(find_runs(texts, window, gram), "runs")
    # Counts are stored before they are joined: a join of stored tables can split a seed that very many runs share.
    seeds = stored(runs.groupBy("seed").count().where("count > 1").select("seed"), "seeds")
    live = stored(runs.join(seeds, "seed").groupBy(*RUNS).agg((F.count("*") > 1).alias("copied")), "live-runs")
    place = F.xxhash64("text_key", "begin")
    wholes = stored(live.groupBy("seed", "whole").agg(((F.count("*") > 1) | F.max("copied")).alias("repeats"), F.min(place).alias("first")), "wholes")
    branches = wholes.groupBy("seed").agg((F.count("*") > 1).alias("branches"))
    wholes = stored(wholes.join(branches, "seed"), "branches")
    # Of equal runs one comes apart, for runs that share a part of it.
    live = live.join(wholes, ["seed", "whole"]).select(
        *RUNS, "repeats", (F.col("branches") & (~F.col("repeats") | (place == F.col("first")))).alias("apart")).where("repeats or apart")
    live = stored(live, "repeated-runs")
    inner = compact_paths(live.where("repeats")).withColumn("continues", F.lit(True)).checkpoint()
    parts = live.join(inner, "whole", "left").groupBy("text_key").agg(
        F.sort_array(F.collect_list(F.struct("begin", "n", "seed", "repeats", "apart", F.coalesce("continues", F.lit(False)).alias("continues")))).alias("runs"))

    def places_of(text: bytes, runs: list[dict], hashes: WordRanges) -> np.ndarray:
        """Columns ``(begin, end, seed, hash of the words)`` for the paths and single edges of a text."""
        words = text.split()
        paths: list[list] = []
        for run in runs:
            begin, end = run["begin"], run["begin"] + run["n"]
            if run["repeats"] and run["continues"] and paths and paths[-1][1] == begin:
                paths[-1][1] = end
            elif run["repeats"]:
                paths.append([begin, end, run["seed"]])
        whole = [(begin, end - 1 + window, seed, int.from_bytes(
            hashlib.blake2b(b" ".join(words[begin:end - 1 + window]), digest_size=8).digest(), "little", signed=True))
            for begin, end, seed in paths]
        apart = [r for r in runs if r["apart"]]
        found = np.array(whole, np.int64).reshape(-1, 4).T
        if not apart:
            return found
        begin = np.concatenate([np.arange(r["begin"], r["begin"] + r["n"]) for r in apart])
        seed = np.repeat([r["seed"] for r in apart], [r["n"] for r in apart])
        edges = hashes.read(words).of(begin, begin + window).view(np.int64)
        return np.concatenate([found, np.stack([begin, begin + window, seed, edges])], axis=1)

    def work(batches: Iterator[list]) -> Iterator[list]:
        hashes, unpack = WordRanges(), zstandard.ZstdDecompressor().decompress
        for keys, data, copies, runs in batches:
            for start in range(0, len(keys), 100):
                some = slice(start, start + 100)
                parts = [places_of(unpack(t.as_py()), r.as_py(), hashes) for t, r in zip(data[some], runs[some], strict=True)]
                sizes = [p.shape[1] for p in parts]
                begin, end, seed, edges = np.concatenate(parts, axis=1)
                yield [np.repeat(keys[some].to_numpy(), sizes), begin.astype(np.int32), end.astype(np.int32), seed, edges,
                       np.repeat(copies[some].to_numpy(), sizes)]

    held = packed(texts).groupBy("text_key").agg(F.any_value("data").alias("data"), F.count("*").alias("copies")).join(parts, "text_key")
    sources = stored(map_batches(held, work, {"text_key": "bigint", "begin": "int", "end": "int", "seed": "bigint", "words": "bigint",
                                              "copies": "bigint"}), "sources")
    again = stored(sources.groupBy("seed", "words").agg(F.sum("copies").alias("places")).where("places > 1").drop("places"), "places")
    return sources.join(again, ["seed", "words"]).select("text_key", "begin", "end")


def remove_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` for every document; ``kept`` holds the words that stay, joined by spaces.

    Words are what lies between spaces, tabs and line breaks, unchanged.  A word is removed if ``window`` consecutive
    words that cover it also start anywhere else in the table, the same document included.  All are judged on the
    input, and none cross documents.  NULL texts have no words; repeated rows are copies and lose all words if they are
    long enough; NULL ids stay; other columns are ignored; an empty table gives no rows.  ``gram`` only trades speed for
    memory."""
    ensure_checkpoint_dir(docs.sparkSession)
    data = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.xxhash64(data).alias("text_key"), data.alias("data"))
    texts = rows.select("text_key", "data").where(F.octet_length("data") >= 2 * window - 1)
    lists = stored(repeated_passages(texts, window, gram).groupBy("text_key")
                   .agg(F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("ranges")), "ranges")

    def work(batches: Iterator[list]) -> Iterator[list]:
        unpack = zstandard.ZstdDecompressor().decompress
        for ids, data, found in batches:
            counts, removed, kept = [], [], []
            for text, ranges in zip(data.to_pylist(), found.to_pylist(), strict=True):
                words, left, at = unpack(text).split(), [], 0
                for r in ranges or []:
                    left += words[at:r["begin"]]
                    at = max(at, r["end"])
                left += words[at:]
                counts.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left).decode())
            yield [ids, counts, removed, kept]

    return map_batches(packed(rows).join(lists, "text_key", "left").select("doc_id", "data", "ranges"), work,
                       {"doc_id": "bigint", "n_words": "bigint", "n_removed": "bigint", "kept": "string"})


def without_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of 35 words that repeat, and the digest of the others."""
    kept = remove_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
