"""Value ranges and histograms as tables.

Only the minimum, maximum and count of a column reach the driver; every row is binned and counted by a
hash aggregate, and empty bins come from joining the counts to the (tiny) table of bins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railbands.operators.quantiles import _valid_values

HISTOGRAM_SCHEMA = T.StructType([
    T.StructField("bin", T.IntegerType()),
    T.StructField("bin_lo", T.DoubleType()),
    T.StructField("bin_hi", T.DoubleType()),
    T.StructField("count", T.LongType()),
])


def value_range(df: DataFrame, col: str, finite: bool = False) -> DataFrame:
    """One row ``(min_value, max_value, n)`` over non-NULL, non-NaN values; NULLs when there are none."""
    vals = _valid_values(df, col, (), finite)
    return vals.agg(F.min("_v").alias("min_value"), F.max("_v").alias("max_value"),
                    F.count(F.lit(1)).alias("n"))


class EqualWidthBins:
    """``bins`` equal-width bins from ``lo`` to ``hi``; a constant column is widened by 0.5 each way."""

    def __init__(self, lo: float, hi: float, bins: int):
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        self.lo, self.hi, self.bins = float(lo), float(hi), int(bins)
        self.width = (self.hi - self.lo) / self.bins

    def bin_of(self, v: Column) -> Column:
        """``floor((v - lo) / width)``, with the maximum in the last bin."""
        raw = F.floor((v - F.lit(self.lo)) / F.lit(self.width)).cast("int")
        return F.least(F.greatest(raw, F.lit(0)), F.lit(self.bins - 1))

    def table(self, spark) -> DataFrame:
        b = F.col("id").cast("int")
        return spark.range(self.bins).select(
            b.alias("bin"),
            (F.lit(self.lo) + b * F.lit(self.width)).alias("bin_lo"),
            (F.lit(self.lo) + (b + 1) * F.lit(self.width)).alias("bin_hi"),
        )


def fit_bins(df: DataFrame, col: str, bins: int = 50, finite: bool = False) -> EqualWidthBins | None:
    row = value_range(df, col, finite).first()
    if row is None or not row["n"]:
        return None
    return EqualWidthBins(row["min_value"], row["max_value"], bins)


def histogram(df: DataFrame, col: str, bins: int = 50, finite: bool = False,
              edges: EqualWidthBins | None = None) -> DataFrame:
    """Equal-width histogram ``(bin, bin_lo, bin_hi, count)`` of non-NULL, non-NaN values.

    With ``finite``, infinite values are left out too.  No rows when no value is left.
    """
    edges = edges or fit_bins(df, col, bins, finite)
    spark = df.sparkSession
    if edges is None:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    vals = _valid_values(df, col, (), finite)
    counts = vals.groupBy(edges.bin_of(F.col("_v")).alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return (edges.table(spark).join(counts, "bin", "left")
            .select("bin", "bin_lo", "bin_hi", F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def histogram_markers(spark, cuts: Sequence[float], maximum: float, edges: EqualWidthBins) -> DataFrame:
    """Markers laid over a histogram: the cut values, then the maximum, each with the bin holding it.

    ``cuts`` are the ``k - 1`` fitted cut values (bounded by ``k``)."""
    values = [float(c) for c in cuts] + [float(maximum)]
    markers = spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "marker_index int, value double")
    return markers.select("marker_index", "value", edges.bin_of(F.col("value")).alias("bin"))


def edge_histogram(df: DataFrame, col: str, cuts: Sequence[float], lo: float, hi: float) -> DataFrame:
    """Histogram whose edges are ``lo``, the sorted ``cuts`` and ``hi``.

    A value goes to the highest bin whose lower edge is <= the value, so a bin with equal edges holds
    nothing unless it is the highest bin with that lower edge.
    """
    spark = df.sparkSession
    edges = [float(lo), *[float(c) for c in cuts], float(hi)]
    vals = _valid_values(df, col, ())
    v = F.col("_v")
    bin_expr = sum(((v >= F.lit(c)).cast("int") for c in edges[2:-1]), (v >= F.lit(edges[1])).cast("int")) \
        if len(edges) > 2 else F.lit(0)
    counts = vals.groupBy(bin_expr.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    table = spark.createDataFrame([(i, edges[i], edges[i + 1]) for i in range(len(edges) - 1)],
                                  "bin int, bin_lo double, bin_hi double")
    return (table.join(counts, "bin", "left")
            .select("bin", "bin_lo", "bin_hi", F.coalesce("count", F.lit(0)).cast("long").alias("count")))
