"""Every token of every document lies in exactly one place of a sequence."""

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from railbands.llm.packing import difference, fill_windows, pack_documents, read_tokenizer
from tests.llm.helpers import clashing, documents, odd_texts, prose


def test_differencing_gives_near_equal_windows():
    sizes = [7, 8, 5, 6, 4] * 6
    windows = difference(sizes, 5)
    assert sorted(i for w in windows for i in w) == list(range(30))
    sums = [sum(sizes[i] for i in w) for w in windows]
    assert max(sums) - min(sums) <= 2


def test_windows_hold_everything_within_capacity():
    for sizes in ([], [3], [10, 10, 10], [9, 8, 7, 1], [25, 1, 1], [5] * 11):
        windows = fill_windows(sizes, 10)
        assert len(windows) == -(-sum(sizes) // 10)
        assert all(sum(n for _, _, n in w) <= 10 for w in windows)
        tokens = sorted((i, s + k) for w in windows for i, s, n in w for k in range(n))
        assert tokens == [(i, k) for i, size in enumerate(sizes) for k in range(size)]


def test_round_trip(spark):
    texts = [*odd_texts(), "it's <|endoftext|> a <|END trap", "ΑΣ İ ǅ Ⅳ µ ª ²3", *(prose(i, 40 * i) for i in range(1, 60))]
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    docs = clashing(documents(spark, rows)).repartition(3)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in rows}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, read_tokenizer(), capacity=256, group_windows=8).collect():
        part = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert (r.ids_crc32, r.doc_tokens) == (zlib.crc32(part.tobytes()), len(ids[r.doc_id]))
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == ids.keys()
    for runs, size in [(pieces[i], len(ids[i])) for i in ids] + [(s, None) for s in sequences.values()]:
        at = 0
        for start, length in sorted(runs):
            assert start == at and length > 0
            at += length
        assert at <= 256 if size is None else at == size
    assert len(sequences) <= sum(map(len, ids.values())) / 256 + 4  # one window at most is left open per partition
    assert pack_documents(docs.limit(0), read_tokenizer()).collect() == []
