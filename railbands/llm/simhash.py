"""SimHash fingerprints of documents and their near-duplicate groups.

Fingerprints within a small bit distance are found by covering: the code words of a covering code serve as
anchors, every fingerprint is copied to all anchors within the covering radius plus the distance sought, and
fingerprints are compared only where they meet at an anchor.

A 64-bit fingerprint is treated as two halves.  Of two fingerprints that differ in at most three bits, one
half differs in at most one.  The anchors of a half are the words of the Hamming code of length 31, with the
32nd bit free: each half has an anchor within one bit, and every half at most one bit away from it has that
anchor within two bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbands.llm.batches import keyed_texts, map_batches, whole_runs
from railbands.llm.components import connected_components
from railbands.session import ensure_checkpoint_dir
from railbands.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
FEW = 8  # up to so many fingerprints at an anchor are compared pair by pair


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text: a bit is set if it is set in over half of the shingle hashes."""
    from xxhash import xxh64_intdigest

    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    if len(parts) <= words:
        return xxh64_intdigest(b" ".join(parts), HASH_SEED)
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)), strict=False))
    hashes = np.fromiter((xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, len(parts) - words + 1)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    bits = (2 * votes > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits)`` with the fingerprint as a signed 64-bit number."""
    def work(batches: Iterator[list]) -> Iterator[list]:
        for ids, texts in batches:
            bits = np.array([fingerprint(t, words) for t in texts.to_pylist()], np.uint64)
            yield [ids, bits.view(np.int64)]

    return map_batches(keyed_texts(docs, id_col, text_col), work, {"doc_id": "bigint", "bits": "bigint"})


def anchors(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ``(anchor, fingerprint number)`` pairs of unsigned ``bits``; an anchor names its half in bit 32."""
    keys, owners = [], []
    number = np.arange(len(bits))
    for half in (0, 1):
        value = (bits >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)
        syndrome = np.zeros(len(bits), np.int64)
        for place in range(1, 32):
            syndrome ^= np.where((value >> np.uint64(place - 1)) & np.uint64(1), place, 0)
        flip = np.where(syndrome > 0, np.uint64(1) << np.maximum(syndrome - 1, 0).astype(np.uint64), np.uint64(0))
        near = value ^ flip
        found = [(near, number), (near ^ np.uint64(1 << 31), number)]
        for place in range(1, 32):
            other = syndrome ^ place
            pick = (syndrome > 0) & (other > place)
            pair = np.uint64(1 << (place - 1)) ^ (np.uint64(1) << (other[pick] - 1).astype(np.uint64))
            found.append((value[pick] ^ pair, number[pick]))
        keys += [k | np.uint64(half << 32) for k, _ in found]
        owners += [n for _, n in found]
    return np.concatenate(keys).astype(np.int64), np.concatenate(owners)


def bit_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def _bucket_links(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever is linked among ``bits``, one at most for each fingerprint but the first."""
    todo = np.unique(bits)
    a, b = [], []
    while len(todo):
        front, todo = todo[:1], todo[1:]
        while len(front) and len(todo):
            near = np.zeros(len(todo), bool)
            by = np.zeros(len(todo), np.uint64)
            for f in front:
                hit = ~near & (bit_distance(todo, f) <= max_bits)
                by[hit] = f
                near |= hit
            a.append(by[near])
            b.append(todo[near])
            front, todo = todo[near], todo[~near]
    return (np.concatenate(a), np.concatenate(b)) if a else (bits[:0], bits[:0])


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` between different fingerprints ``bits`` that join all those within ``max_bits`` (3 at most)."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the anchors cover distances of 0 to 3 bits")

    def place(batches: Iterator[list]) -> Iterator[list]:
        for (column,) in batches:
            bits = column.to_numpy(zero_copy_only=False).astype(np.int64)
            for at in range(0, len(bits), 4096):
                part = bits[at:at + 4096]
                keys, owners = anchors(part.view(np.uint64))
                yield [keys, part[owners]]

    def compare(batches: Iterator[list]) -> Iterator[list]:
        for keys, bits in whole_runs(batches):
            bits = bits.view(np.uint64)
            cuts = np.flatnonzero(np.diff(keys)) + 1
            starts, ends = np.r_[0, cuts], np.r_[cuts, len(keys)]
            sizes = np.repeat(ends - starts, ends - starts)
            few = (sizes > 1) & (sizes <= FEW)
            a, b = [], []
            small_keys, small = keys[few], bits[few]
            for step in range(1, min(FEW, len(small))):
                hit = (small_keys[step:] == small_keys[:-step]) & (bit_distance(small[step:], small[:-step]) <= max_bits)
                a.append(small[step:][hit])
                b.append(small[:-step][hit])
            for at in np.flatnonzero(ends - starts > FEW):
                x, y = _bucket_links(bits[starts[at]:ends[at]], max_bits)
                a.append(x)
                b.append(y)
            if a:
                yield [np.concatenate(a).view(np.int64), np.concatenate(b).view(np.int64)]

    placed = map_batches(distinct.select("bits"), place, {"anchor": "bigint", "bits": "bigint"})
    met = placed.repartition("anchor").sortWithinPartitions("anchor")
    return map_batches(met, compare, {"a": "bigint", "b": "bigint"}).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    Documents belong together when a chain of fingerprints, each within ``max_bits`` of the next, joins them;
    ``component_id`` is the smallest id of the group.  A text without words (NULL, empty, blank) has
    fingerprint zero and is linked like any other.  Repeated rows and equal fingerprints form one group; a
    NULL id is kept and never names a group that has another id; other columns are ignored; an empty table
    gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, id_col, text_col, words).checkpoint()
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(linked_fingerprints(distinct, max_bits)).withColumnRenamed("node", "bits")
    named = distinct.join(groups, "bits").groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = groups.join(named, "component").select("bits", "component_id")
    # Stored before the join, so that a fingerprint with very many documents can be split there.
    known = distinct.join(linked, "bits", "left").select(
        "bits", F.coalesce("component_id", "first_id").alias("component_id")).checkpoint()
    return marked.join(known, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS,
                     max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of every group of near copies, the one with the smallest id, in all its columns.

    Of rows with the same id one stays.  A document without an id cannot be told from others and stays.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, words, max_bits)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias(id_col)).distinct()
    kept = docs.join(first, id_col, "left_semi").dropDuplicates([id_col])
    return kept.unionByName(docs.where(F.col(id_col).isNull()))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies that it belongs to."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
