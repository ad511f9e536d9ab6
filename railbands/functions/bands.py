"""Cut points to band numbers.

A band is the number of splits that are less than or equal to a value, so bands are ``[lo, hi)`` intervals
between -inf and +inf and a value equal to a split goes to the upper band.  The split lists are tiny
(k - 1 values), so they travel as literals inside the expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def nudge_repeated(cuts: Sequence[float], step: float) -> list[float]:
    """Raise a cut that equals any earlier split by ``step``, checking the earlier splits in order.

    ``v, v, v`` becomes ``v, v + step, v + 2 * step``.  Every band keeps its number, so some bands can
    be empty.
    """
    splits: list[float] = []
    for cut in cuts:
        value = cut
        for earlier in splits:
            if earlier == value:
                value = value + step
        splits.append(value)
    return splits


def drop_repeated(cuts: Sequence[float]) -> list[tuple[float, bool]]:
    """Mark each cut kept unless it equals the cut before it."""
    marked = []
    for i, cut in enumerate(cuts):
        marked.append((cut, i == 0 or cut != cuts[i - 1]))
    return marked


def band_count(c: Column, splits: Sequence[float]) -> Column:
    """Number of ``splits`` that are <= the value, as an int; NULL and NaN give NULL."""
    if not splits:
        terms: Column = F.lit(0)
    else:
        terms = sum(((c >= F.lit(float(s))).cast("int") for s in splits[1:]),
                    (c >= F.lit(float(splits[0]))).cast("int"))
    return F.when(c.isNotNull() & ~F.isnan(c), terms.cast("int"))


def double_sql(value: float) -> str:
    """A SQL literal that reads back as exactly ``value``."""
    value = float(value)
    if value != value:
        return "CAST('NaN' AS DOUBLE)"
    if value in (float("inf"), float("-inf")):
        return f"CAST('{'-' if value < 0 else ''}Infinity' AS DOUBLE)"
    return f"{value!r}D"


def band_count_sql(column: str, splits: Sequence[float]) -> str:
    """SQL text of :func:`band_count`, for ``SQLTransformer`` stages that are saved with a model."""
    if not splits:
        terms = "0"
    else:
        terms = " + ".join(f"CAST({column} >= {double_sql(s)} AS INT)" for s in splits)
    return f"CASE WHEN {column} IS NULL OR isnan({column}) THEN NULL ELSE CAST({terms} AS INT) END"
