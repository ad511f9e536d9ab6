"""Packing of tokenised documents into training sequences of a fixed length.

Documents longer than a sequence fill whole sequences by themselves; what is left of each document is
balanced over a group of windows by Karmarkar-Karp multiway differencing: every piece starts as a partial
partition of its own, and the two partial partitions with the largest imbalance are merged with their
windows in opposite order until one partition is left.  Its windows are nearly equal.  A window that still
exceeds the capacity is trimmed, and the trimmed tokens go to windows with room; when no window has room
the number of windows rises.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from collections.abc import Iterator

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from railbands.llm.batches import keyed_texts, map_batches
from railbands.sources.tables import read_table

SEQUENCE_TOKENS = 2048
GROUP_WINDOWS = 64
END_ID = 1
WORD_CACHE = 400_000  # words, and runs of letters, whose ids a task remembers

PIECE_COLUMNS = {"doc_id": "bigint", "start": "bigint", "length": "bigint", "ids_crc32": "bigint",
                 "doc_tokens": "bigint", "sequence_id": "bigint", "offset": "bigint"}


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Spread ``sizes`` over ``windows`` by multiway differencing; returns the item numbers of each window."""
    # A partial partition is (its imbalance, a tie-breaker, its windows in use from the fullest down).
    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)] if windows > 1 else []
    if not heap:
        return [list(range(len(sizes)))]
    heapq.heapify(heap)
    for tie in range(len(sizes), 2 * len(sizes) - 1):
        (_, _, a), (_, _, b) = heapq.heappop(heap), heapq.heappop(heap)
        # Counting empty windows, the fullest of one side meets the emptiest of the other.
        alone_a, alone_b = windows - len(b), windows - len(a)
        merged = a[:alone_a] + b[:alone_b]
        merged += [(x + y, p + q) for (x, p), (y, q) in zip(a[alone_a:], reversed(b[alone_b:]), strict=True)]
        merged.sort(key=lambda w: -w[0])
        least = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[0][0], tie, merged))
    return [items for _, items in heap[0][2]]


def fill_windows(sizes: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows of ``(item, start, length)`` that hold every token of every item and at most ``capacity``."""
    count = max(1, -(-sum(sizes) // capacity))
    windows, spare = [], []
    for items in difference(sizes, count):
        room, window = capacity, []
        for i in items:
            take = min(room, sizes[i])
            if take:
                window.append((i, 0, take))
                room -= take
            if take < sizes[i]:
                spare.append((i, take, sizes[i] - take))
        windows.append((room, window))
    windows += [(capacity, []) for _ in range(count - len(windows))]
    open_windows = [w for w in windows if w[0]]
    out = [window for room, window in windows if not room]
    for i, start, length in sorted(spare, key=lambda s: -s[2]):
        while length:
            if not open_windows:
                open_windows.append((capacity, []))
            open_windows.sort(key=lambda w: w[0])
            # The tightest window that holds the whole piece, else the one with the most room.
            at = next((k for k, w in enumerate(open_windows) if w[0] >= length), len(open_windows) - 1)
            room, window = open_windows.pop(at)
            take = min(room, length)
            window.append((i, start, take))
            start, length = start + take, length - take
            if room > take:
                open_windows.append((room - take, window))
            else:
                out.append(window)
    return [w for w in out + [w for _, w in open_windows] if w]


class WordIds(dict):
    """Token ids of space-separated words as little-endian 32-bit bytes, encoded on first use.

    The tokenizer drops white space and never joins text across it, so a document's ids are those of its
    words in order.  Words of plain Latin letters, digits and punctuation are cut into runs here and only the
    runs go through the tokenizer's model; every other word takes the tokenizer's full path.
    """

    LETTERS = "a-zß-öø-ÿ"
    PLAIN = re.compile(r"[!-&(-~À-ÖØ-öø-ÿ]+")  # no apostrophe: the tokenizer splits contractions
    RUNS = re.compile(f"[{LETTERS}]+|[0-9]|[^{LETTERS}0-9]+")

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        spelled = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {c: spelled.pre_tokenize_str(chr(c))[0][0] for c in range(33, 256) if self.PLAIN.match(chr(c))}
        self.runs: dict[str, bytes] = {}

    def run(self, run: str) -> bytes:
        coded = self.runs.get(run)
        if coded is None:
            coded = b"".join(t.id.to_bytes(4, "little") for t in self.model.tokenize(run.translate(self.spelling)))
            if len(self.runs) < WORD_CACHE:
                self.runs[run] = coded
        return coded

    def __missing__(self, word: str) -> bytes:
        if self.PLAIN.fullmatch(word) and not any(s in word for s in self.special):
            coded = b"".join(map(self.run, self.RUNS.findall(word.lower())))
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            coded = b"".join(i.to_bytes(4, "little") for i in ids)
        if len(word) <= 64 and len(self) < WORD_CACHE:
            self[word] = coded
        return coded

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def pack_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = SEQUENCE_TOKENS, group_windows: int = GROUP_WINDOWS) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens; one row per piece of a document.

    ``tokenizer_json`` is the text of a word-based ``tokenizers`` file.  Each document ends in token 1.
    Packing runs inside each input partition without a shuffle; only the last group of a partition can
    leave a window partly empty.  A NULL or empty text is a document of one token; a NULL id is kept;
    repeated rows are packed as often as they occur; an empty table gives no rows; other columns are ignored.
    Texts of any length are cut, never shortened.
    """
    end = END_ID.to_bytes(4, "little")

    def work(batches: Iterator[list]) -> Iterator[list]:
        words = WordIds(tokenizer_json)
        sequence = TaskContext.get().partitionId() << 40
        rest: list[tuple] = []  # (doc id, first token, ids, tokens of the document) still to be packed
        waiting = 0
        rows: list[tuple] = []

        def flush(group: list[tuple]) -> None:
            nonlocal sequence
            for window in fill_windows([len(g[2]) // 4 for g in group], capacity):
                offset = 0
                for i, start, length in window:
                    doc, first, ids, total = group[i]
                    rows.append((doc, first + start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), total,
                                 sequence, offset))
                    offset += length
                sequence += 1

        for doc_ids, texts in batches:
            for doc, text in zip(doc_ids.to_pylist(), texts.to_pylist(), strict=True):
                ids = words.of(text or "") + end
                total = len(ids) // 4
                whole = total // capacity * capacity
                for start in range(0, whole, capacity):
                    rows.append((doc, start, capacity, zlib.crc32(ids[4 * start:4 * (start + capacity)]), total, sequence, 0))
                    sequence += 1
                if whole < total:
                    rest.append((doc, whole, ids[4 * whole:], total))
                    waiting += total - whole
                if waiting >= group_windows * capacity:
                    # Cut the last document where the group is exactly full.
                    over = waiting - group_windows * capacity
                    last = rest[-1]
                    cut = len(last[2]) - 4 * over
                    rest[-1] = (last[0], last[1], last[2][:cut], total)
                    flush(rest)
                    rest = [(last[0], last[1] + cut // 4, last[2][cut:], total)] if over else []
                    waiting = over
            yield list(zip(*rows, strict=True)) if rows else [[]] * len(PIECE_COLUMNS)
            rows.clear()
        if rest:
            flush(rest)
            yield list(zip(*rows, strict=True))

    return map_batches(keyed_texts(docs, id_col, text_col), work, PIECE_COLUMNS)


def read_tokenizer(folder: str | None = None) -> str:
    """The word tokenizer's file in ``folder`` (default: environment variable ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of every document lies in training sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), read_tokenizer())
