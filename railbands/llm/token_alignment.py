"""Which tokens of two tokenizers cover the same text.

A text is cut wherever tokens of both vocabularies end at the same byte.  The cuts are found by divide and conquer:
a shared end near the middle splits the tokens of both sides in two halves, which are split in turn; tokens
without a shared end between them form a group.  The last tokens of a group end together and are linked.

Both vocabularies start a new token at a single space between two words, so such spaces are the first cuts, and what
lies between them is aligned once and remembered.  The links of each pair of ids are then counted over the corpus,
which shows what a token of one vocabulary mostly becomes in the other.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbands.llm.batches import keyed_texts, map_batches
from railbands.session import ensure_checkpoint_dir
from railbands.sources.tables import read_table

REMEMBERED = 500_000  # stretches of text whose alignment a task remembers
REMEMBERED_CHARS = 48
BROADCAST_PAIRS = 1_000_000  # counted pairs of ids that are sent to every task; more are joined by shuffling
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
SPACE = "▁"  # how pieces spell a space

ALIGNED = {"row": "bigint", "doc_id": "bigint", "n_a": "bigint", "n_b": "bigint", "n_groups": "bigint", "groups": "string",
           "pairs": "array<bigint>", "times": "array<bigint>"}


def middle_cut(a: list[int], b: list[int], a_from: int, a_to: int, b_from: int, b_to: int) -> tuple[int, int] | None:
    """The tokens after the shared end nearest to the middle of tokens ``a_from..a_to`` and ``b_from..b_to``.

    ``a`` and ``b`` hold the byte where each token ends.  The end of the last tokens doesn't count."""
    middle = (a_from + a_to - 1) // 2
    for step in range(a_to - a_from):
        at = middle + (step + 1) // 2 * (1 if step % 2 else -1)
        if a_from <= at < a_to - 1:
            other = bisect_left(b, a[at], b_from, b_to)
            if b[other] == a[at]:
                return at + 1, other + 1
    return None


def shared_groups(a: list[int], b: list[int]) -> list[tuple[int, int, int, int]]:
    """Smallest groups of tokens that cover the same bytes: ``(a_from, a_to, b_from, b_to)`` in order.

    Both sides must end at the same byte."""
    groups, todo = [], [(0, len(a), 0, len(b))] if a else []
    while todo:
        a_from, a_to, b_from, b_to = todo.pop()
        cut = middle_cut(a, b, a_from, a_to, b_from, b_to) if a_to - a_from > 1 and b_to - b_from > 1 else None
        if cut is None:
            groups.append((a_from, a_to, b_from, b_to))
        else:
            todo += [(cut[0], a_to, cut[1], b_to), (a_from, cut[0], b_from, cut[1])]
    return groups


class Aligner:
    """Alignments of texts, put together from those of the stretches between their single spaces.

    An alignment is ``(tokens of A << 32 | tokens of B, groups as text, linked pairs)``, or None where one of the
    vocabularies can't spell the text exactly."""

    # The pattern that cuts words for the byte-level vocabulary, and the letters on which all versions of it agree.
    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    PLAIN = re.compile("[!-~À-ɏ]+")

    def __init__(self, byte_bpe: str, piece_bpe: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer, pre_tokenizers

        self.a = Tokenizer.from_str(byte_bpe)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_bpe)
        letters = sorted(pre_tokenizers.ByteLevel.alphabet())
        # Printable bytes stand for themselves; the others follow from code point 256 on, in order.
        plain = {c: ord(c) for c in letters if ord(c) < 256}
        value = plain | dict(zip([c for c in letters if c not in plain], [c for c in range(256) if chr(c) not in plain], strict=True))
        added = {i: t.content.encode() for i, t in self.a.get_added_tokens_decoder().items()}
        self.bytes_a = {i: added[i] if i in added else bytes(value[c] for c in t) for t, i in self.a.get_vocab().items()}
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        # Where merges are numbered in their order, a faster encoder gives the same ids for plain text.
        ranks = {t: i for i, t in self.bytes_a.items() if i not in added}
        merged = [len(ranks) - len(merges) + i == ranks[bytes(value[c] for c in "".join(m if isinstance(m, list) else m.split(" ")))]
                  for merges in [json.loads(byte_bpe)["model"]["merges"]] for i, m in enumerate(merges)]
        self.fast = Encoding("plain", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary if all(merged) else None
        self.sizes_a = {i: len(t) for i, t in self.bytes_a.items()}
        self.names = [str(i) for i in range(max(*self.bytes_a, len(self.bytes_b)) + 1)]
        self.known: dict[str, tuple | None] = {}

    def encode_a(self, text: str) -> list[int]:
        if self.fast and self.PLAIN.fullmatch(text):
            return self.fast(" " + text)
        return self.a.encode(" " + text, add_special_tokens=False).ids

    def align(self, text: str, a: list[int], b: list[int]) -> tuple | None:
        spelled = b" " + text.encode()
        ends_a = list(accumulate([self.sizes_a[i] for i in a]))
        parts_b = [self.bytes_b[i] for i in b]
        # A's tokens spell any bytes, so their length tells whether all are there.
        if ends_a[-1] != len(spelled) or b"".join(parts_b) != spelled:
            return None
        if len(a) == 1 or len(b) == 1:
            groups = [(0, len(a), 0, len(b))]
        else:
            groups = shared_groups(ends_a, list(accumulate(map(len, parts_b))))
        names_a, names_b = [self.names[i] for i in a], [self.names[i] for i in b]
        return (len(a) << 32 | len(b),
                ";".join([f"{','.join(names_a[i:j])}|{','.join(names_b[k:m])}" for i, j, k, m in groups]),
                array("q", [a[j - 1] << 32 | b[m - 1] for _, j, _, m in groups]).tobytes())

    def of(self, texts: list[str | None]) -> Iterator[tuple[int, int, str, bytes]]:
        """Tokens of A and of B, groups and linked pairs of each text; none if a part of it can't be spelled."""
        stretches = [BETWEEN_WORDS.split(t) if t else [] for t in texts]
        new = list(set().union(*stretches) - self.known.keys())
        found = dict(zip(new, map(self.align, new, map(self.encode_a, new), self.b.encode(new, num_threads=1)), strict=True))
        kept = {t: found.pop(t) for t in new[:max(0, REMEMBERED - len(self.known))] if len(t) <= REMEMBERED_CHARS}
        self.known |= kept
        for words in stretches:
            parts = [self.known[w] if w in self.known else found[w] for w in words]
            if not parts or None in parts:
                yield 0, 0, "", b""
            else:
                sizes, groups, pairs = zip(*parts, strict=True)
                size = sum(sizes)
                yield size >> 32, size & 0xFFFFFFFF, ";".join(groups), b"".join(pairs)


def align_texts(docs: DataFrame, byte_bpe: str, piece_bpe: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of vocabulary A (a byte-level ``tokenizers`` file) and B (a ``sentencepiece`` model).

    Returns one row per document: a unique ``row``, ``doc_id``, the tokens of both sides, ``groups`` like
    ``a1,a2|b1;a3|b2,b3``, and the linked pairs of ids (A's id in the upper 32 bits) with how often each occurs.
    NULL and empty texts, and texts that one side can't spell exactly, have no tokens.  Repeated rows and NULL ids
    stay; an empty table gives no rows; other columns are ignored.  No row is shuffled."""
    def work(batches: Iterator[list]) -> Iterator[list]:
        aligner = Aligner(byte_bpe, piece_bpe)
        row = TaskContext.get().partitionId() << 40
        for ids, texts in batches:
            for start in range(0, len(ids), 256):
                found = []
                some = aligner.of(texts[start:start + 256].to_pylist())
                for doc, (a, b, groups, links) in zip(ids[start:start + 256].to_pylist(), some, strict=True):
                    pairs, times = np.unique(np.frombuffer(links, "<i8"), return_counts=True)
                    found.append((row, doc, a, b, len(links) // 8, groups, pairs, times))
                    row += 1
                yield list(zip(*found, strict=True))

    return map_batches(keyed_texts(docs, id_col, text_col), work, ALIGNED)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``(pair, n, best)``: the links of each pair of ids, and whether no other token of A has more with that token of B."""
    counts = (aligned.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy(F.col("pairs").alias("pair"))
              .agg(F.sum("times").alias("n")).checkpoint())
    b = F.col("pair").bitwiseAND(0xFFFFFFFF)
    most = counts.groupBy(b.alias("b")).agg(F.max("n").alias("most"))
    return counts.withColumn("b", b).join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best")).checkpoint()


def rate_links(aligned: DataFrame, counts: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """``(row, n_links, n_best, count_sum)``: how many links of a text are the usual ones, and how usual they are."""
    if counts.count() <= broadcast_pairs:
        counts = F.broadcast(counts)
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).join(counts, F.col("pairs") == F.col("pair"))
    return links.groupBy("row").agg(F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                    F.sum(F.col("times") * F.col("n")).alias("count_sum"))


def read_vocabularies(folder: str | None = None) -> tuple[str, bytes]:
    """The byte-level and the piece vocabulary in ``folder`` (default: environment variable ``TOKENIZER_DIR``)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def summarize_alignment(docs: DataFrame, byte_bpe: str, piece_bpe: bytes, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """How the two vocabularies agree on every document, and the digest of its groups (see :func:`align_texts`)."""
    ensure_checkpoint_dir(docs.sparkSession)
    groups = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = align_texts(docs, byte_bpe, piece_bpe).select(*[c for c in ALIGNED if c != "groups"], groups).checkpoint()
    rated = rate_links(aligned, count_pairs(aligned), broadcast_pairs)
    zero = lambda c: F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
    return aligned.drop("pairs", "times").join(rated, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", zero("n_links"), zero("n_best"), zero("count_sum"), "groups_sha256")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a piece vocabulary cut every document, and how usual each text's pairs of tokens are."""
    return summarize_alignment(read_table(spark, data_dir, "documents"), *read_vocabularies())
