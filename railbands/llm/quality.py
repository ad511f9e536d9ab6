"""Quality scores from naive Bayes support vectors.

A text is described by indicators of n-grams over the shapes of its words.  Every indicator is scaled by the
log-count ratio of the two classes, as in naive Bayes, and a linear classifier with hinge loss is fitted to
the scaled indicators by dual coordinate descent.  A logistic curve turns its margin into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbands.llm.batches import keyed_texts, map_batches
from railbands.llm.labelled import class_counts, feature_rows, fold, sample_labelled, sigmoid
from railbands.sources.tables import read_table

TRAINING_ROWS = 20_000
MAX_FEATURES = 20_000
THRESHOLD = 0.5
FOLDS, HELD_OUT = 3, 1

SHARES = (0.0, 0.02, 0.1, 0.3, 0.6)  # an n-gram has one indicator for each share of the text that it exceeds
LENGTHS = (0, 4, 8, 16, 32, 64, 128)
RUNS = ((re.compile(r"[^\W\d_]+"), lambda m: ("A" if m[0].isupper() else "Aa" if m[0][0].isupper() else "a")
         if len(m[0]) > 1 else ("A" if m[0].isupper() else "a")), (re.compile(r"\d+"), lambda m: "9"))


class Shapes(dict):
    """The shape of a word: letter runs as ``a``, ``A`` or ``Aa``, digits as ``9``, the rest as it is."""

    def __missing__(self, word: str) -> str:
        shape = word
        for pattern, to in RUNS:
            shape = pattern.sub(to, shape)
        shape = shape[:12]
        if len(self) < 200_000 and len(word) <= 64:
            self[word] = shape
        return shape


def text_features(text: str, shapes: Shapes) -> set[str]:
    """Indicators of the text's 1- to 3-grams of word shapes, of repeated words and lines, and of its length."""
    words = text.split()
    marks = list(map(shapes.__getitem__, words))
    found = {f"words>{n}" for n in LENGTHS if len(words) > n}
    grams = Counter(marks)
    grams.update(zip(marks, marks[1:], strict=False))
    grams.update(zip(marks, marks[1:], marks[2:], strict=False))
    grams["same word"] = sum(map(str.__eq__, words, words[1:]))
    lines = text.split("\n")
    grams["same line"] = (len(lines) - len(set(lines))) * len(words) // len(lines)
    for gram, n in grams.items():
        name = gram if isinstance(gram, str) else " ".join(gram)
        found.update(f"{name}>{share}" for share in SHARES if n > share * len(words))
    return found


def fit_hinge(labels: np.ndarray, rows: list[np.ndarray], scale: np.ndarray, cost: float = 0.1, rounds: int = 12,
              seed: int = 1) -> tuple[np.ndarray, float]:
    """Weights and intercept of a linear classifier with hinge loss over rows of indicators worth ``scale``.

    Dual coordinate descent: the multiplier of one row at a time moves to its optimum within 0 and ``cost``.
    """
    side = np.where(labels > 0, 1.0, -1.0)
    weights, intercept = np.zeros(len(scale)), 0.0
    multipliers = np.zeros(len(rows))
    norms = np.array([1.0 + (scale[r] ** 2).sum() for r in rows])
    order = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            row, values = rows[i], scale[rows[i]]
            slope = side[i] * (weights[row] @ values + intercept) - 1
            new = min(max(multipliers[i] - slope / norms[i], 0.0), cost)
            if new != multipliers[i]:
                move = (new - multipliers[i]) * side[i]
                weights[row] += move * values
                intercept += move
                multipliers[i] = new
    return weights, intercept


def fit_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to probabilities, by Newton steps."""
    # Softened targets keep the curve finite when the margins separate the classes.
    ones, zeros = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels > 0, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    x = np.c_[margins, np.ones(len(margins))]
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        p = sigmoid(x @ curve)
        bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        curve -= np.clip(np.linalg.solve(bend, x.T @ (p - target)), -5, 5)
    return float(curve[0]), float(curve[1])


def fit_quality(sample: DataFrame, max_features: int = MAX_FEATURES) -> tuple[dict[str, float], float]:
    """Weights of the indicators and an offset, such that their sum is the log odds of good quality.

    Every fifth text of the sample is kept from the classifier and fits the curve.  A sample without rows of
    both classes gives no weights and the log odds of its share of ones.
    """
    shapes = Shapes()
    size = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    total = [size.get(0, 0), size.get(1, 0)]
    if not all(total):
        return {}, float(np.log((total[1] + 0.5) / (total[0] + 0.5)))
    counts = class_counts(sample, lambda t: text_features(t, shapes), least=3)
    known = sorted(counts, key=lambda n: (-sum(counts[n]), n))[:max_features]
    zeros, ones = np.array([counts[n] for n in known], float).T + 1
    ratio = np.log((ones / ones.sum()) / (zeros / zeros.sum()))
    number = {n: i for i, n in enumerate(known)}
    labels, (rows,) = feature_rows(
        sample, lambda t: [sorted(number[f] for f in text_features(t, shapes) & number.keys())])
    curve_part = np.arange(len(rows)) % 5 == 4
    weights, intercept = fit_hinge(labels[~curve_part], [r for r, c in zip(rows, curve_part, strict=True) if not c], ratio)
    margins = np.array([weights[r] @ ratio[r] + intercept for r in rows])
    slope, offset = fit_curve(margins[curve_part], labels[curve_part])
    return ({n: float(w) for n, w in zip(known, slope * weights * ratio, strict=True) if w}, slope * intercept + offset)


def quality_scores(docs: DataFrame, model: tuple[dict[str, float], float], id_col: str = "doc_id",
                   text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, score, predicted)``: the probability that each whole text is of good quality, and 1 from ``threshold`` on.

    A NULL or empty text scores as one without words; repeated rows score alike and stay; a NULL id is kept;
    other columns are ignored; an empty table gives no rows.
    """
    weights, intercept = model

    def work(batches: Iterator[list]) -> Iterator[list]:
        shapes = Shapes()
        for ids, texts in batches:
            raw = np.array([intercept + sum(map(weights.__getitem__, sorted(text_features(t or "", shapes) & weights.keys())))
                            for t in texts.to_pylist()])
            score = sigmoid(raw)
            yield [ids, score, (score >= threshold).astype(np.int32)]

    return map_batches(keyed_texts(docs, id_col, text_col), work,
                       {"doc_id": "bigint", "score": "double", "predicted": "int"})


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, from a model that never saw the labels of the held-out fold."""
    docs = keyed_texts(read_table(spark, data_dir, "documents"), "doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", FOLDS) != HELD_OUT)
    model = fit_quality(sample_labelled(docs, labels, "quality", TRAINING_ROWS))
    return quality_scores(docs, model).select(
        "doc_id", F.coalesce(fold("doc_id", FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"), "score", "predicted")
