"""Column profiles and table shapes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbands.functions.text import value_text
from railbands.operators.numbering import row_index
from railbands.operators.relational import spread


def long_values(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, value)`` with one row per input row and column, values as text, NULL kept."""
    cols = list(cols or df.columns)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), value_text(F.col(c), types[c]).alias("value")) for c in cols
    ])
    return spread(df).select(F.inline(pairs))


def value_counts(df: DataFrame, cols: Sequence[str] | None = None, numbered: bool = True) -> DataFrame:
    """Frequency of every distinct value of every column, in one long table.

    One scan and one aggregate for all columns: the table is unpivoted to text values and counted with a
    hash aggregate (partial counts are taken before the shuffle).  With ``numbered``, ``id`` numbers each
    column's values from 0 by count descending, then value ascending (code points), NULL last.
    Returns ``(column_name, id, value, count)`` or, unnumbered, ``(column_name, value, count)``.
    """
    counts = long_values(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    if not numbered:
        return counts
    ranked = row_index(counts, [F.col("count").desc(), F.col("value").asc_nulls_last()],
                       name="id", partition_by=["column_name"])
    return ranked.select("column_name", "id", "value", "count")


def table_shape(name_col: str = "table", **tables: DataFrame) -> DataFrame:
    """Row and column counts of each named table: ``(table, n_rows, n_cols)``."""
    parts = [
        t.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias(name_col), "n_rows", F.lit(len(t.columns)).alias("n_cols"))
        for name, t in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
