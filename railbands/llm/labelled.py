"""Bounded samples of labelled documents for fitting text classifiers.

A sample is drawn by hash, so it is the same for any partitioning, and its expected size never exceeds the
limit that the caller sets.  Only the sample's ids are broadcast; texts stay where they are read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railbands.llm.batches import map_batches
from railbands.session import ensure_checkpoint_dir


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def sample_labelled(docs: DataFrame, labels: DataFrame, label_col: str, limit: int) -> DataFrame:
    """About ``limit`` labelled rows at most as ``(doc_id, text, label)``; labels other than 0 and 1 are left out.

    ``docs`` has ``doc_id`` and ``text``.  The result is checkpointed, since fitting reads it several times.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    known = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(label_col).cast("int").alias("label"))
    known = known.where("doc_id is not null and label in (0, 1)").dropDuplicates(["doc_id"])
    share = min(1.0, limit / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.join(F.broadcast(picked), "doc_id").select("doc_id", "text", "label").checkpoint()


def class_counts(sample: DataFrame, features: Callable[[str], set], least: int) -> dict[str, tuple[int, int]]:
    """In how many texts of class 0 and of class 1 each feature occurs, for features in at least ``least`` texts."""
    def work(batches: Iterator[list]) -> Iterator[list]:
        for _, texts, labels in batches:
            seen = (Counter(), Counter())
            for text, label in zip(texts.to_pylist(), labels.to_pylist(), strict=True):
                seen[label].update(features(text or ""))
            names = list(seen[0] | seen[1])
            yield [names, [seen[0][n] for n in names], [seen[1][n] for n in names]]

    counted = map_batches(sample, work, {"feature": "string", "zeros": "bigint", "ones": "bigint"})
    summed = counted.groupBy("feature").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"))
    return {r.feature: (r.zeros, r.ones) for r in summed.where(F.col("zeros") + F.col("ones") >= least).toLocalIterator()}


def feature_rows(sample: DataFrame, find: Callable[[str], list[list[int]]], parts: int = 1) -> tuple[np.ndarray, list]:
    """Labels, and for each part of ``find``'s result the feature numbers of every text, in a fixed order of texts."""
    names = [f"part_{i}" for i in range(parts)]

    def work(batches: Iterator[list]) -> Iterator[list]:
        for ids, texts, labels in batches:
            found = [find(t or "") for t in texts.to_pylist()]
            yield [ids, labels, *([f[i] for f in found] for i in range(parts))]

    rows = map_batches(sample, work, {"doc_id": "bigint", "label": "int"} | dict.fromkeys(names, "array<int>")).collect()
    rows.sort(key=lambda r: (r.doc_id, r.label))
    return (np.array([r.label for r in rows], float),
            [[np.array(r[n], np.int64) for r in rows] for n in names])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
