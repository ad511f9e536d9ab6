"""Fitted trip encoding: category dictionaries, price bands, duration deciles and parsed times.

Fitting runs on Spark: one unpivoted aggregate for all dictionaries, the range-and-offset exact quantiles
for the cuts.  The dictionaries stay a table, which encoding joins, so a column may have any number of
categories; only the ``k - 1`` cut values per binned column reach the driver.

A fitted model holds weights for every category in any case, so for models the encoder also becomes a
``PipelineModel`` of standard stages, which can be saved, loaded and applied to a stream.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbands.functions.bands import band_count_sql, drop_repeated, nudge_repeated
from railbands.functions.parsing import WALLCLOCK_PATTERN
from railbands.operators.numbering import row_index
from railbands.operators.profiling import long_values
from railbands.operators.quantiles import exact_quantiles
from railbands.spec import TRIPS, TripSpec

# A dictionary up to this size, counting its text and a fixed cost per row, is sent to every executor.
BROADCAST_BYTES = 64 << 20
ROW_BYTES = 64


def _category_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return (long_values(df, cols).where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))


def category_dictionaries(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value, id, count)``: per column, non-NULL values ranked from 0 by count
    descending, ties by value in code-point order.  One scan and one aggregate for all columns; the
    ranking is spread over ranges of values, so a column may have any number of them."""
    ranked = row_index(_category_counts(df, cols), [F.col("count").desc(), F.col("value").asc()], "id", ["column_name"])
    return ranked.select("column_name", "value", F.col("id").cast("int").alias("id"), "count")


def add_ids(df: DataFrame, dictionaries: DataFrame, cols: Sequence[str], broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` with ``<col>_id`` for each of ``cols``, NULL for values that the dictionaries lack.

    Small dictionaries are broadcast.  Larger ones are joined by shuffling, where adaptive execution splits
    the rows of a very common value over several tasks."""
    size = F.sum(F.octet_length("value") + F.lit(ROW_BYTES)).alias("size")
    sizes = {r["column_name"]: r["size"] for r in dictionaries.groupBy("column_name").agg(size).collect()}
    names = df.columns
    for c in cols:
        ids = dictionaries.where(F.col("column_name") == c).select(F.col("value").alias("_value"), F.col("id").alias(f"{c}_id"))
        if sizes.get(c, 0) <= broadcast_bytes:
            ids = F.broadcast(ids)
        df = df.join(ids, F.col(c) == F.col("_value"), "left").drop("_value")
    return df.select(*names, *[f"{c}_id" for c in cols])


def fit_cuts(df: DataFrame, col: str, k: int) -> list[float]:
    """The ``k - 1`` exact cuts of ``col`` (empty when the column has no value)."""
    rows = exact_quantiles(df, col, k).collect()
    return [r["cut"] for r in sorted(rows, key=lambda r: r["cut_index"])]


def fit_cuts_of(df: DataFrame, parts: dict[str, int]) -> dict[str, list[float]]:
    """Exact cuts of several columns in one pass: ``{column: k}`` to ``{column: cuts}``.

    The columns are unpivoted into ``(column, value, k)`` and cut per column, so the table is scanned
    once for all of them."""
    pairs = F.array(*[F.struct(F.lit(c).alias("_col"), F.col(c).cast("double").alias("_val"),
                               F.lit(k).alias("_parts")) for c, k in parts.items()])
    long = df.select(F.inline(pairs))
    rows = exact_quantiles(long, "_val", "_parts", group_cols=["_col"]).collect()
    cuts: dict[str, list[float]] = {c: [] for c in parts}
    for r in sorted(rows, key=lambda r: (r["_col"], r["cut_index"])):
        cuts[r["_col"]].append(r["cut"])
    return cuts


@dataclass
class TripEncoder:
    """Fitted encoding state of a :class:`TripSpec`; ``dictionaries`` is a stored table like
    :func:`category_dictionaries`."""

    dictionaries: DataFrame
    price_cuts: list[float]
    duration_cuts: list[float]
    spec: TripSpec = field(default=TRIPS)

    @property
    def price_splits(self) -> list[float]:
        return nudge_repeated(self.price_cuts, self.spec.nudge_step)

    @property
    def duration_splits(self) -> list[float]:
        return [c for c, kept in drop_repeated(self.duration_cuts) if kept]

    @cached_property
    def labels(self) -> dict[str, list[str]]:
        """The values of each column in id order, as model state on the driver."""
        found: dict[str, list[str]] = {c: [] for c in self.spec.categorical}
        for r in sorted(self.dictionaries.select("column_name", "id", "value").collect(), key=lambda r: r["id"]):
            found[r["column_name"]].append(r["value"])
        return found

    def stages(self) -> PipelineModel:
        """The encoder as standard stages, to be saved as a part of a model."""
        s = self.spec
        cats = list(s.categorical)
        indexer = StringIndexerModel.from_arrays_of_labels(
            [self.labels[c] or [""] for c in cats], inputCols=cats,
            outputCols=[f"_{c}_index" for c in cats], handleInvalid="keep")
        ids = [f"CASE WHEN `_{c}_index` < {len(self.labels[c])} THEN CAST(`_{c}_index` AS INT) END AS `{c}_id`" for c in cats]
        codes = SQLTransformer(statement=f"SELECT *, {', '.join([*ids, *self._code_sql()])} FROM __THIS__")
        return PipelineModel(stages=[indexer, codes])

    def _code_sql(self) -> list[str]:
        s = self.spec
        times = [f"CASE WHEN `{c}` RLIKE r'{WALLCLOCK_PATTERN}' THEN try_cast(`{c}` AS TIMESTAMP_NTZ) END AS `{c}_time`"
                 for c in s.time_columns]
        return [f"{band_count_sql(s.price, self.price_splits)} AS `{s.label}`",
                f"{band_count_sql(s.duration, self.duration_splits)} AS `{s.bucket_column}`", *times]

    def transform(self, df: DataFrame) -> DataFrame:
        """Encoded rows: input columns (times replaced by ``<col>_time``) plus ids, label and buckets."""
        s = self.spec
        coded = add_ids(df, self.dictionaries, s.categorical).selectExpr("*", *self._code_sql())
        keep = [f"{c}_time" if c in s.time_columns else c for c in df.columns]
        return coded.select(*keep, *s.id_columns, s.label, s.bucket_column)

    def encode_new(self, df: DataFrame) -> DataFrame:
        """Ids and duration buckets of new rows (no price needed)."""
        s = self.spec
        bucket = f"{band_count_sql(s.duration, self.duration_splits)} AS `{s.bucket_column}`"
        return add_ids(df, self.dictionaries, s.categorical).selectExpr("*", bucket)


def fit_trip_encoder(valid: DataFrame, spec: TripSpec = TRIPS) -> TripEncoder:
    """Fit dictionaries, price cuts and duration cuts on ``valid`` rows (repeated rows counted)."""
    dictionaries = category_dictionaries(valid, spec.categorical).checkpoint()
    cuts = fit_cuts_of(valid, {spec.price: spec.price_bands, spec.duration: spec.duration_buckets})
    return TripEncoder(dictionaries, cuts[spec.price], cuts[spec.duration], spec)
