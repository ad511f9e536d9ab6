"""Keyed pseudo-random numbers.

A row's number depends only on its key and a seed, never on partitioning or row order, so samples and
train/test splits are reproducible on any cluster and can be recomputed by any SQL engine with ``md5``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def keyed_hash(key: Column | str, seed: int) -> Column:
    """The first 8 hex digits of ``md5('<seed>:<key>')`` read as an unsigned 32-bit number."""
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def keyed_uniform(key: Column | str, seed: int) -> Column:
    """A number in [0, 1): ``keyed_hash / 2^32``."""
    return keyed_hash(key, seed) / F.lit(TWO_POW_32)
