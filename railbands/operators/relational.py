"""Projections, filters, ordering and de-duplication.

All of these are plain Catalyst expressions, so filters on scanned columns are pushed into the Parquet
reader and unused columns are pruned from the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INPUT_PARTITIONS_CONF = "spark.railbands.input.partitions"


def sql_view(spark, query: str, **tables: DataFrame) -> DataFrame:
    """Run a Spark SQL ``query`` over DataFrames bound to names: ``{name}`` in the text refers to
    ``tables[name]``.  The bound DataFrames are planned with the query, so filters still reach scans."""
    return spark.sql(query, **tables)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove ``cols``; names that do not exist are ignored."""
    return df.drop(*cols)


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep ``cols`` in the given order."""
    return df.select(*cols)


def filter_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where every one of ``cols`` is non-NULL.  NaN is a value here, unlike ``dropna``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def filter_nonzero(df: DataFrame, col: str) -> DataFrame:
    """Remove rows where ``col`` is 0; negative values and NaN stay."""
    return df.where(F.col(col) != F.lit(0))


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Keep rows where ``col`` equals ``value`` exactly (case and spaces matter)."""
    return df.where(F.col(col) == F.lit(value))


def filter_compare_columns(df: DataFrame, a: str, b: str, equal: bool = True) -> DataFrame:
    """Rows where ``a`` equals (or differs from) ``b``; a NULL on either side matches neither."""
    cond = F.col(a) == F.col(b) if equal else F.col(a) != F.col(b)
    return df.where(cond)


def flatten_struct(df: DataFrame, col: str, rename: dict[str, str] | None = None) -> DataFrame:
    """Lift the fields of struct column ``col`` to top-level columns, optionally renaming them."""
    others = [c for c in df.columns if c != col]
    out = df.select(*others, f"{col}.*")
    return out.withColumnsRenamed(rename) if rename else out


def sort_rows(df: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    """Global ascending sort (NaN after every number, NULL first).  Sort only right before a sink."""
    return df.orderBy(*cols)


def preview_rows(df: DataFrame, n: int, order_by: Sequence[Column], position: str = "position") -> DataFrame:
    """The first ``n`` rows in a reproducible order, numbered from 1.

    ``orderBy().limit()`` plans as a distributed top-k: every partition keeps its own ``n`` best rows and
    only those reach the final merge, so the work does not depend on a global sort.
    """
    top = df.orderBy(*order_by).limit(n)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def dedupe_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per distinct ``key``; for rows that are copies of each other, any copy.

    Plans as an aggregate with a map-side partial step, so a key repeated many times is collapsed
    before the shuffle.
    """
    return df.dropDuplicates(list(key))


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal rows over ``partitions``, by default as many as the setting ``spark.railbands.input.partitions`` names.

    A single small file is read as one partition, which would run CPU-heavy per-row work (parsing,
    unpivoting, model fitting) in one task.  Without a number the rows stay as they were read, which is
    right for large inputs.  Streams are returned unchanged.
    """
    partitions = partitions or df.sparkSession.conf.get(INPUT_PARTITIONS_CONF, None)
    return df.repartition(int(partitions)) if partitions and not df.isStreaming else df
