"""Small made-up tables for the text operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def documents(spark, texts, first_id: int = 0):
    """A documents table; entries are texts, or pairs of an id and a text."""
    rows = [t if isinstance(t, tuple) else (first_id + i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, None, "made up", len(t or "")) for i, t in rows], SCHEMA)


def odd_texts() -> list:
    """Texts that operators must survive: missing, empty, blank, one word, very long, repeated, not Latin."""
    return [None, "", " \n\t ", "word", "ab " * 60_000, "same text twice", "same text twice", "日本語 テキスト 🙂 ÉÀß", (None, "row without an id")]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghijklmnop") for _ in range(pick.randint(2, 8))) for _ in range(words))


def clashing(df):
    """The same rows with further columns named like those that operators use inside."""
    from pyspark.sql import functions as F

    return df.withColumns({c: F.lit(None).cast("string") for c in ("bits", "label", "score", "digest", "component", "host", "anchor")
                           if c not in df.columns})
