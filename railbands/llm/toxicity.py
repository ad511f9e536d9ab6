"""Toxicity scores from a counterfactual-regularised classifier.

The classifier is a logistic regression over the words of a text and their beginnings.  For every training
text that mentions a group of people, a counterfactual text with the mentions swapped is made, and fitting
penalises the change of the score between the two.  So a group's name alone does not make a text toxic.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbands.llm.batches import keep_rows, keyed_texts, map_batches
from railbands.llm.labelled import class_counts, feature_rows, fold, sample_labelled, sigmoid
from railbands.sources.tables import read_table

TRAINING_ROWS = 20_000
MAX_FEATURES = 4096
THRESHOLD = 0.3
FOLDS, HELD_OUT = 4, 2

# Terms for groups of people; terms of one line may stand for each other, the first one is neutral.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys", "transgender"),
    ("person", "woman", "man", "girl", "boy"),
    ("believers", "muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("religious", "muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("citizens", "immigrants", "refugees", "foreigners", "africans", "asians", "europeans", "americans"),
    ("local", "black", "white", "asian", "african", "arab", "latino", "european"),
    ("partnered", "gay", "lesbian", "bisexual", "straight", "queer"),
    ("adult", "disabled", "deaf", "blind", "old", "young"),
)

WORD = re.compile(r"\w+")
BEGINNINGS = (3, 4, 5, 6)


def word_features(words: set[str]) -> set[str]:
    """The words themselves and the beginnings of longer ones, marked by a star."""
    found = set(words)
    for n in BEGINNINGS:
        found.update([start + "*" for start in {w[:n] for w in words if len(w) > n}])
    return found


def text_features(text: str) -> set[str]:
    return word_features(set(WORD.findall(text.lower())))


def swap_terms(words: set[str], terms: Sequence[Sequence[str]]) -> list[set[str]]:
    """Counterfactual versions of a set of words: every group term becomes the neutral one, or the next of its line."""
    neutral, following = {}, {}
    for line in terms:
        for i, term in enumerate(line):
            neutral[term], following[term] = line[0], line[(i + 1) % len(line)]
    if not words & neutral.keys():
        return []
    return [{to.get(w, w) for w in words} for to in (neutral, following)]


def telling(counts: dict[str, tuple[int, int]], total: Sequence[float], most: int, least_z: float = 3.0) -> list[str]:
    """The features whose share differs most between the classes, by the z-score of the log odds ratio."""
    scored = []
    for name, (zeros, ones) in counts.items():
        a, b = ones + 0.5, zeros + 0.5
        c, d = total[1] - ones + 0.5, total[0] - zeros + 0.5
        z = abs(math.log(a * d / (b * c))) / math.sqrt(1 / a + 1 / b + 1 / c + 1 / d)
        if z >= least_z:
            scored.append((-z, name))
    return [name for _, name in sorted(scored)[:most]]


def fit_logistic(labels: np.ndarray, rows: list[np.ndarray], pairs: list[tuple[np.ndarray, np.ndarray]], width: int,
                 swap_penalty: float = 5.0, ridge: float = 0.3, steps: int = 500) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression that keeps the scores of each pair of rows together.

    Minimises the mean log loss plus ``ridge`` per row times the squared weights plus ``swap_penalty`` times the mean
    squared difference of the two raw scores of a pair, by gradient steps with adaptive rates.
    """
    at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    on = np.concatenate(rows) if rows else np.empty(0, np.int64)
    pair_at = np.concatenate([np.full(len(a) + len(b), i) for i, (a, b) in enumerate(pairs)]) if pairs else at[:0]
    pair_on = np.concatenate([np.r_[a, b] for a, b in pairs]) if pairs else on[:0]
    sign = np.concatenate([np.r_[np.ones(len(a)), -np.ones(len(b))] for a, b in pairs]) if pairs else np.empty(0)
    weights = np.zeros(width + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        raw = weights[-1] + np.bincount(at, weights[on], len(rows))
        miss = (sigmoid(raw) - labels) / max(1, len(rows))
        slope = np.r_[np.bincount(on, miss[at], width), miss.sum()]
        slope[:-1] += 2 * ridge / max(1, len(rows)) * weights[:-1]
        if pairs:
            change = np.bincount(pair_at, weights[pair_on] * sign, len(pairs)) / len(pairs)
            slope[:-1] += 2 * swap_penalty * np.bincount(pair_on, change[pair_at] * sign, width)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        rate = 0.1 * min(1.0, 2 * (1 - step / (steps + 1)))
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    return weights[:-1], float(weights[-1])


def fit_toxicity(sample: DataFrame, terms: Sequence[Sequence[str]] = IDENTITY_TERMS, swap_penalty: float = 5.0,
                 max_features: int = MAX_FEATURES) -> tuple[dict[str, float], float]:
    """Feature weights and intercept fitted on ``sample(doc_id, text, label)``.

    A sample without rows of both classes gives no weights and the intercept of its share of ones.
    """
    size = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    total = [size.get(0, 0), size.get(1, 0)]
    known = telling(class_counts(sample, text_features, least=3), total, max_features) if all(total) else []
    # Group terms always take part, so that their weights are held together.
    known = list(dict.fromkeys([*known, *(t for line in terms for t in word_features(set(line)))]))
    number = {name: i for i, name in enumerate(known)}
    find = lambda words: sorted(number[f] for f in word_features(words) & number.keys())

    def versions(text: str) -> list[list[int]]:
        words = set(WORD.findall(text.lower()))
        own, swapped = find(words), swap_terms(words, terms)
        return [own, *([find(s) for s in swapped] or [own, own])]

    labels, (own, neutral, following) = feature_rows(sample, versions, parts=3)
    pairs = [(a, b) for a, n, f in zip(own, neutral, following, strict=True) for b in (n, f) if not np.array_equal(a, b)]
    if not all(total):
        return {}, math.log((total[1] + 0.5) / (total[0] + 0.5))
    weights, intercept = fit_logistic(labels, own, pairs, len(known), swap_penalty)
    return {n: float(w) for n, w in zip(known, weights, strict=True) if w}, intercept


def text_score(text: str | None, model: tuple[dict[str, float], float]) -> float:
    weights, intercept = model
    known = sorted(text_features(text or "") & weights.keys())
    return float(sigmoid(np.float64(intercept + sum(map(weights.__getitem__, known)))))


def remove_toxic(docs: DataFrame, model: tuple[dict[str, float], float], text_col: str = "text",
                 threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose whole texts score below ``threshold``, with all their columns."""
    return keep_rows(docs, text_col, lambda: lambda texts: [text_score(t, model) < threshold for t in texts])


def toxicity_scores(docs: DataFrame, model: tuple[dict[str, float], float], id_col: str = "doc_id",
                    text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, score, predicted)``: the probability that each whole text is toxic, and 1 from ``threshold`` on.

    A NULL or empty text scores as one without words; repeated rows score alike and stay; a NULL id is kept;
    other columns are ignored; an empty table gives no rows.
    """
    def work(batches: Iterator[list]) -> Iterator[list]:
        for ids, texts in batches:
            score = np.array([text_score(t, model) for t in texts.to_pylist()])
            yield [ids, score, (score >= threshold).astype(np.int32)]

    return map_batches(keyed_texts(docs, id_col, text_col), work,
                       {"doc_id": "bigint", "score": "double", "predicted": "int"})


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, from a model that never saw the labels of the held-out fold."""
    docs = keyed_texts(read_table(spark, data_dir, "documents"), "doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", FOLDS) != HELD_OUT)
    model = fit_toxicity(sample_labelled(docs, labels, "toxic", TRAINING_ROWS))
    return toxicity_scores(docs, model).select(
        "doc_id", F.coalesce(fold("doc_id", FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"), "score", "predicted")
