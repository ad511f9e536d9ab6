"""Exact and approximate cut points.

Exact cuts (zero rank error) are computed without ever holding a column in one place:

1. count rows per distinct value (a hash aggregate with a map-side partial step, so a value that fills a
   third of the table is one row after the first stage);
2. cut the value axis into ordered ranges, with range bounds taken from an approximate quantile sketch of
   the distinct values (at most ``ranges`` numbers reach the driver);
3. total the counts per range and turn them into offsets, which needs only ``groups x ranges`` rows;
4. keep only the ranges that hold a target rank, run a cumulative count inside each of them, and pick the
   value whose cumulative count first reaches the rank.

Grouped cut points (one set per route, say) use the same ranges, so a group that holds a large share of
the rows is spread over many ranges rather than sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railbands.operators.joins import join_null_safe
from railbands.session import ensure_checkpoint_dir

SKETCH_ERROR = 0.001


def _valid_values(df: DataFrame, col: str, group_cols: Sequence[str], finite: bool = False) -> DataFrame:
    v = F.col(col).cast("double")
    out = df.select(*group_cols, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    if finite:
        out = out.where(~F.col("_v").isin(float("inf"), float("-inf")))
    return out


def _default_ranges(df: DataFrame) -> int:
    return max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def range_buckets(counts: DataFrame, value: str, ranges: int, out: str = "_b") -> DataFrame:
    """Add an int column ``out``: which of about ``ranges`` ordered value ranges a row falls in."""
    probs = [i / ranges for i in range(1, ranges)]
    bounds = counts.approxQuantile(value, probs, min(SKETCH_ERROR, 0.5 / ranges)) if ranges > 1 else []
    splits = [float("-inf"), *sorted({b for b in bounds if b == b and abs(b) != float("inf")}), float("inf")]
    if len(splits) < 3:
        return counts.withColumn(out, F.lit(0))
    bucketed = Bucketizer(splits=splits, inputCol=value, outputCol=out + "_d", handleInvalid="keep").transform(counts)
    return bucketed.withColumn(out, F.col(out + "_d").cast("int")).drop(out + "_d")


def exact_quantiles(
    df: DataFrame,
    col: str,
    k: int | str,
    group_cols: Sequence[str] = (),
    *,
    ranges: int | None = None,
    index_col: str = "cut_index",
    value_col: str = "cut",
) -> DataFrame:
    """The ``k - 1`` interior cut points of ``col``, per group if ``group_cols`` are given.

    Cut ``i`` is the value at 1-based rank ``(i * n + k - 1) div k`` among the ``n`` non-NULL, non-NaN
    values sorted ascending, repeated values counted, without interpolation.  Groups with no value give
    no rows.  ``k`` is a number, or the name of an integer column that is constant within each group (to
    cut several unpivoted columns into different numbers of parts in one pass).  Returns
    ``(*group_cols, index_col int, value_col double)``.
    """
    g = list(group_cols)
    if isinstance(k, int):
        if k < 2:
            raise ValueError("k must be at least 2")
        source = df.withColumn("_k", F.lit(k))
    else:
        source = df.withColumn("_k", F.col(k).cast("int"))
    vals = _valid_values(source, col, [*g, "_k"])
    ensure_checkpoint_dir(df.sparkSession)
    # Stored, since the range bounds and the cuts both read the counts and the source should be read once.
    counts = vals.groupBy(*g, "_k", "_v").agg(F.count(F.lit(1)).alias("_c")).checkpoint()
    counts = range_buckets(counts, "_v", ranges or _default_ranges(df))

    per_range = counts.groupBy(*g, "_k", "_b").agg(F.sum("_c").alias("_bc"))
    in_group = Window.partitionBy(*g)
    earlier = in_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_range = per_range.withColumn("_n", F.sum("_bc").over(in_group)).withColumn(
        "_before", F.coalesce(F.sum("_bc").over(earlier), F.lit(0)))

    targets = (
        per_range.where(F.col("_k") >= 2)
        .withColumn(index_col, F.explode(F.sequence(F.lit(1), F.col("_k") - 1)))
        .withColumn("_r", F.expr(f"({index_col} * _n + _k - 1) div _k"))
        .where((F.col("_before") < F.col("_r")) & (F.col("_r") <= F.col("_before") + F.col("_bc")))
        .select(*g, "_b", index_col, "_r", "_before")
    )

    keys = [*g, "_b"]
    wanted = targets.select(*keys).distinct()
    inside = join_null_safe(counts, wanted, keys, "left_semi")
    running = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("_cum", F.sum("_c").over(running))

    hit = join_null_safe(inside, targets, keys)
    hit = hit.where((F.col("_before") + F.col("_cum") - F.col("_c") < F.col("_r"))
                    & (F.col("_r") <= F.col("_before") + F.col("_cum")))
    return hit.select(*g, F.col(index_col).cast("int").alias(index_col), F.col("_v").alias(value_col))


def approx_quantiles(
    df: DataFrame,
    col: str,
    k: int,
    relative_error: float = 0.001,
    *,
    index_col: str = "cut_index",
    value_col: str = "cut",
) -> DataFrame:
    """Approximate interior cut points: one pass, a mergeable sketch per partition, no shuffle of rows.

    Cut ``i`` is an input value whose rank is within ``relative_error * n`` of ``i * n / k``.
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    probs = F.array(*[F.lit(i / k) for i in range(1, k)])
    vals = _valid_values(df, col, ())
    agg = vals.agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", probs, accuracy).alias("_q"))
    return agg.where(F.col("_n") > 0).select(F.posexplode("_q").alias("_pos", value_col)).select(
        (F.col("_pos") + 1).cast("int").alias(index_col), F.col(value_col))
