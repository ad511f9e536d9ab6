"""Removal of byte strings that repeat anywhere in a corpus, by a depth-limited radix sort of suffixes.

Only the first ``window`` bytes of every suffix matter, and only suffixes with equal ones must be found, so the
sort goes from the most significant digit down, keeps suffixes that share all digits so far together, and drops
a suffix as soon as it is alone.  What shares every digit is repeated.

Neighbouring suffixes travel together.  Each window of bytes chooses an anchor, the smallest of the hashed
grams in it; equal windows choose equal anchors at the same distance.  The first digit of a window is the gram
at its anchor, and all windows with one anchor are a single row.  The second digit is the text that a block of
neighbouring windows has in common, the third the whole window.  Windows that are equal as a group leave the
sort together; one of them stays as a witness for others that may equal a part of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbands.llm.batches import map_batches, stored
from railbands.session import ensure_checkpoint_dir
from railbands.sources.tables import read_table

WINDOW = 400
REACH = 256  # windows that may share an anchor; a gram has WINDOW - REACH + 1 bytes
BLOCK = 16  # neighbouring windows judged together by the second digit
PART = 1 << 22  # bytes hashed at once

_RANDOM = np.random.default_rng(7)
BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15 | 5
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class RangeHashes:
    """Hashes of any ranges of a byte string, each in constant time, from running sums."""

    def __init__(self):
        self.powers = self.inverses = np.ones(1, np.uint64)
        self.sums = np.zeros(1, np.uint64)

    def read(self, data: bytes) -> RangeHashes:
        n = len(data) + 1
        if len(self.powers) < n:
            steps = np.full((2, 1 << n.bit_length()), [[BASE], [BASE_INVERSE]], np.uint64)
            steps[:, 0] = 1
            self.powers, self.inverses = np.cumprod(steps, axis=1, dtype=np.uint64)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(BYTE_VALUES[np.frombuffer(data, np.uint8)] * self.powers[:n - 1], out=self.sums[1:])
        return self

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[begin]) * self.inverses[begin])

    def grams(self, length: int) -> np.ndarray:
        return _mix((self.sums[length:] - self.sums[:-length]) * self.inverses[:len(self.sums) - length])


def windows_hash(hashes: RangeHashes, place: np.ndarray, near: np.ndarray, far: np.ndarray, window: int) -> np.ndarray:
    """A hash of all windows that begin ``near`` to ``far`` bytes before ``place``, and of these distances."""
    return hashes.of(place - far, place - near + window) ^ _mix((near * 65536 + far + 1).astype(np.uint64))


def find_anchors(data: bytes, hashes: RangeHashes, window: int = WINDOW, reach: int = REACH, part_bytes: int = PART) -> np.ndarray:
    """Columns ``(anchor, nearest, farthest, shared digit, hash of the windows)`` for each anchor of ``data``.

    The windows that begin ``nearest`` to ``farthest`` bytes before the anchor chose it.  Windows on both sides of a
    cut between parts can choose the same anchor, which then has a row for each side.
    """
    found = [np.empty((5, 0), np.int64)]
    for start in range(0, len(data) - window + 1, part_bytes):
        part = hashes.read(data[start:start + part_bytes + window - 1])
        grams = part.grams(window - reach + 1)
        # The place in the low bits makes the leftmost of equal grams the smallest.
        least = (grams & ~np.uint64(0xFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while width < reach:
            step = min(width, reach - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        place = (least & np.uint64(0xFFFFFF)).astype(np.int64)
        first = np.r_[0, np.flatnonzero(np.diff(place)) + 1]
        last = np.r_[first[1:], len(place)] - 1
        anchor = place[first]
        near, far = anchor - last, anchor - first
        found.append(np.stack([anchor + start, near, far, grams[anchor].view(np.int64),
                               windows_hash(part, anchor, near, far, window).view(np.int64)]))
    return np.concatenate(found, axis=1)


def next_digits(around: bytes, near: int, far: int, shared: int, hashes: RangeHashes, block: int,
                window: int) -> np.ndarray:
    """The windows ``near`` to ``far`` before an anchor in blocks: columns ``(nearest, farthest, shared digit, hash)``.

    ``around`` is the text of these windows, so the anchor lies ``far`` bytes into it.  The digit covers what
    all windows of a whole block have in common, whether or not they chose this anchor.
    """
    hashes.read(around)
    number = np.arange(near // block, far // block + 1)
    low, high = np.maximum(number * block, near), np.minimum(number * block + block - 1, far)
    common = hashes.of(far - number * block, far - number * block - block + 1 + window)
    digit = _mix(common ^ _mix(number.astype(np.uint64) + np.uint64(shared & 0xFFFFFFFFFFFFFFFF)))
    return np.stack([low, high, digit.view(np.int64),
                     windows_hash(hashes, np.full(len(low), far), low, high, window).view(np.int64)])


PLACE = {"text_key": "bigint", "anchor": "int", "near": "int", "far": "int", "shared": "bigint", "whole": "bigint",
         "witness": "boolean"}


def sort_pass(rows: DataFrame) -> DataFrame:
    """One digit of the sort: rows that share theirs with others, and what becomes of them.

    ``repeated`` rows equal another one in all their windows.  ``deeper`` rows may equal others in some windows,
    so the next digit decides; of equal rows only one goes on.  Groups are counted, never gathered.
    """
    # Counts are stored before they are joined: a join of stored tables can split a digit that very many rows share.
    digits = (rows.groupBy("shared").agg(F.count("*").alias("n"), (F.min("whole") != F.max("whole")).alias("mixed"))
              .where("n > 1").drop("n"))
    live = stored(rows.join(stored(digits, "digits"), "shared"), "live-rows")
    equal = stored(live.groupBy("shared", "whole")
                   .agg(F.count("*").alias("copies"), F.min(F.struct("text_key", "anchor")).alias("first")), "equal-rows")
    goes_on = (F.col("copies") == 1) | (F.col("first") == F.struct("text_key", "anchor"))
    return live.join(equal, ["shared", "whole"]).select(
        *PLACE, (F.col("copies") > 1).alias("repeated"), (F.col("mixed") & goes_on).alias("deeper"))


def repeated_ranges(texts: DataFrame, window: int = WINDOW, reach: int = REACH, block: int = BLOCK,
                    part_bytes: int = PART) -> DataFrame:
    """``(text_key, begin, end)``: byte ranges of ``texts(text_key, data)`` whose windows all start elsewhere too.

    Rows with equal text keys are copies of one text; ranges may overlap.
    """
    def anchors(batches: Iterator[list]) -> Iterator[list]:
        hashes = RangeHashes()
        for keys, data in batches:
            parts = [find_anchors(d, hashes, window, reach, part_bytes) for d in data.to_pylist()]
            owner = np.repeat(keys.to_numpy(), [p.shape[1] for p in parts])
            anchor, near, far, shared, whole = np.concatenate(parts, axis=1)
            yield [owner, anchor.astype(np.int32), near.astype(np.int32), far.astype(np.int32), shared, whole,
                   np.zeros(len(owner), bool)]

    def cut(batches: Iterator[list]) -> Iterator[list]:
        for keys, data, places in batches:
            rows = []
            for key, text, found in zip(keys.to_pylist(), data.to_pylist(), places.to_pylist(), strict=True):
                for p in found:
                    rows.append((key, p["anchor"], p["near"], p["far"], p["shared"], p["repeated"],
                                 text[p["anchor"] - p["far"]:p["anchor"] - p["near"] + window]))
            yield list(zip(*rows, strict=True))

    def digits(size: int):
        def work(batches: Iterator[list]) -> Iterator[list]:
            hashes = RangeHashes()
            for columns in batches:
                keys, anchor, near, far, shared, witness, around, low, high = (c.to_pylist() for c in columns)
                parts = []
                for i, text in enumerate(around):
                    # Only the windows still in question, with the text that belongs to them.
                    text = text[far[i] - high[i]:far[i] - low[i] + window]
                    parts.append(next_digits(text, low[i], high[i], shared[i], hashes, size, window))
                count = [p.shape[1] for p in parts]
                begin, end, digit, whole = np.concatenate(parts, axis=1)
                yield [np.repeat(keys, count), np.repeat(np.array(anchor, np.int32), count), begin.astype(np.int32),
                       end.astype(np.int32), digit, whole, np.repeat(np.array(witness, bool), count)]

        return work

    ranges = lambda judged: judged.where("repeated and not witness").select(
        "text_key", (F.col("anchor") - F.col("far")).alias("begin"), (F.col("anchor") - F.col("near") + window).alias("end"))

    first = stored(sort_pass(stored(map_batches(texts, anchors, PLACE), "anchors")), "first-digit")
    # The text around the anchors that go on; each text is fetched once, however many copies it has.
    places = (first.where("deeper").dropDuplicates(["text_key", "anchor", "near", "far"]).groupBy("text_key")
              .agg(F.collect_list(F.struct("anchor", "near", "far", "shared", "repeated")).alias("places")))
    held = texts.groupBy("text_key").agg(F.any_value("data").alias("data")).join(places, "text_key")
    around = stored(map_batches(held, cut, {"text_key": "bigint", "anchor": "int", "near": "int", "far": "int", "shared": "bigint",
                                            "witness": "boolean", "around": "binary"}), "around")
    blocks = map_batches(around.select("*", F.col("near").alias("low"), F.col("far").alias("high")), digits(block), PLACE)
    second = stored(sort_pass(stored(blocks, "blocks")), "second-digit")
    left = second.where("deeper").select(
        "text_key", "anchor", F.col("near").alias("low"), F.col("far").alias("high"), F.col("shared").alias("digit"),
        (F.col("witness") | F.col("repeated")).alias("settled")).dropDuplicates(["text_key", "anchor", "low"])
    left = around.join(left, ["text_key", "anchor"]).where("low between near and far").select(
        "text_key", "anchor", "near", "far", F.col("digit").alias("shared"), F.col("settled").alias("witness"), "around", "low", "high")
    third = sort_pass(stored(map_batches(left, digits(1), PLACE), "windows"))
    return ranges(first).unionByName(ranges(second)).unionByName(ranges(third))


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges in order, with those that touch or overlap joined."""
    merged: list[tuple[int, int]] = []
    for begin, end in sorted(ranges):
        if merged and begin <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((begin, end))
    return merged


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                   reach: int = REACH, block: int = BLOCK, part_bytes: int = PART) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept)`` for every document.

    A byte of the UTF-8 text is removed if a string of ``window`` bytes that covers it also starts anywhere else
    in the table, the same document included.  Ranges never cross documents, and all are judged on the input.
    ``kept`` holds the bytes that stay; it is binary, since a range can end inside a character.
    NULL texts count as empty; repeated rows are copies and lose all bytes if they are long enough; NULL ids stay;
    other columns are ignored; an empty table gives no rows.  ``reach`` and ``part_bytes`` only trade
    speed for memory.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    data = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.xxhash64(data).alias("text_key"), data.alias("data"))
    texts = rows.select("text_key", "data").where(F.octet_length("data") >= window)
    ranges = repeated_ranges(texts, window, reach, block, part_bytes).distinct()
    lists = ranges.groupBy("text_key").agg(F.collect_list(F.struct("begin", "end")).alias("ranges"))

    def work(batches: Iterator[list]) -> Iterator[list]:
        for keys, data, ranges in batches:
            removed, spans, rest = [], [], []
            for text, found in zip(data.to_pylist(), ranges.to_pylist(), strict=True):
                merged = merge_ranges([(r["begin"], r["end"]) for r in found])
                cuts = [0, *(at for span in merged for at in span), len(text)]
                removed.append(sum(e - b for b, e in merged))
                spans.append(len(merged))
                rest.append(b"".join(text[b:e] for b, e in zip(cuts[::2], cuts[1::2], strict=True)))
            yield [keys, removed, spans, rest]

    changed = stored(map_batches(texts.groupBy("text_key").agg(F.any_value("data").alias("data")).join(lists, "text_key"), work,
                                 {"text_key": "bigint", "removed": "bigint", "spans": "bigint", "rest": "binary"}), "changed-texts")
    return rows.join(changed, "text_key", "left").select(
        "doc_id", F.octet_length("data").cast("bigint").alias("n_bytes"), F.coalesce("removed", F.lit(0)).alias("n_removed"),
        F.coalesce("spans", F.lit(0)).alias("n_spans"), F.coalesce("rest", "data").alias("kept")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "kept")


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere in strings of 400 bytes, and the digest of what is left."""
    return remove_repeats(read_table(spark, data_dir, "documents"))
