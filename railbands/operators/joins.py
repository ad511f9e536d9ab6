"""Joins on keys that may be NULL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL; the result keeps the left side's key columns.

    The right side's keys are renamed first, so joining two DataFrames derived from the same source is
    unambiguous.
    """
    renamed = right.select(*[F.col(c).alias(f"_rk_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(renamed[f"_rk_{k}"])
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return joined
    return joined.drop(*[f"_rk_{k}" for k in keys])
