"""Pearson correlation matrix as a long table.

One aggregate pass computes every population variance and covariance (numerically stable central-moment
aggregates with map-side partial aggregation); the 36 cells are then formed from that single row and
exploded, without collecting anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(col_a, col_b, corr)`` for every ordered pair of ``cols``.

    Rows with a NULL in any of ``cols`` are left out.  The diagonal is 1; a cell is NULL when either
    column is constant (or there are no rows).
    """
    cols = list(cols)
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna(how="any")
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, a in enumerate(cols):
        aggs.append(F.var_pop(a).alias(f"_var_{i}"))
        for j in range(i + 1, len(cols)):
            aggs.append(F.covar_pop(a, cols[j]).alias(f"_cov_{i}_{j}"))
    moments = rows.agg(*aggs)

    cells = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i == j:
                value = F.when(F.col("_n") > 0, F.lit(1.0))
            else:
                lo, hi = min(i, j), max(i, j)
                denom = F.sqrt(F.col(f"_var_{lo}") * F.col(f"_var_{hi}"))
                raw = F.try_divide(F.col(f"_cov_{lo}_{hi}"), F.when(denom > 0, denom))
                value = F.when(raw.isNotNull(), F.least(F.greatest(raw, F.lit(-1.0)), F.lit(1.0)))
            cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                  value.cast("double").alias("corr")))
    return moments.select(F.inline(F.array(*cells)))
