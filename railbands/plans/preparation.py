"""The preparation run: clean and sample, profile, encode with histogram data, correlate.

All outputs live under one run folder.  Each output is written as a committed attempt (see
``sources.versioned``), and every stage reads the previous stage's written output, so a stopped run can be
resumed: finished outputs are kept, a half-written output is ignored, and only the missing outputs are
produced again, from the same inputs, giving the same rows as an uninterrupted run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from railbands.models.encoding import TripEncoder
from railbands.operators.correlation import correlation_matrix
from railbands.operators.histogram import histogram
from railbands.operators.profiling import value_counts
from railbands.operators.relational import spread
from railbands.plans.cleaning import TRIP_CSV_SCHEMA, VALID_TRIPS_CTE, clean_trips, keyed_uniform_sql, sample_trips_of
from railbands.plans.encoding import encode_rows, load_encoder, save_encoder
from railbands.session import new_work_dir
from railbands.sources.csv_io import csv_scan, csv_sink, path_exists, value_counts_sink
from railbands.sources.tables import read_quotes
from railbands.sources.versioned import current_attempt, new_attempt
from railbands.spec import TRIPS, TripSpec

log = logging.getLogger(__name__)

OUTPUTS = ["sample", "column_counts", "encoded_sample", "price_histogram", "correlation"]

ENCODED_SCHEMA = T.StructType([
    *[f for f in TRIP_CSV_SCHEMA.fields if f.name not in TRIPS.time_columns],
    T.StructField("departure_time", T.TimestampNTZType()),
    T.StructField("arrival_time", T.TimestampNTZType()),
    *[T.StructField(c, T.IntegerType()) for c in TRIPS.code_columns],
])
COUNTS_SCHEMA = "id bigint, value string, count bigint, column_name string"
HISTOGRAM_SCHEMA = "bin int, bin_lo double, bin_hi double, count bigint"
CORRELATION_SCHEMA = "col_a string, col_b string, corr double"


class PreparationRun:
    """The outputs of one run folder and how to produce each from the previous stage's output."""

    def __init__(self, spark: SparkSession, quotes: DataFrame, run_dir: str, spec: TripSpec = TRIPS):
        self.spark, self.quotes, self.run_dir, self.spec = spark, quotes, run_dir.rstrip("/"), spec
        self._opened: dict[str, DataFrame] = {}  # a committed attempt never changes

    def path(self, output: str) -> str:
        return f"{self.run_dir}/{output}"

    def current(self, output: str) -> str | None:
        return current_attempt(self.spark, self.path(output))

    def read(self, output: str) -> DataFrame:
        path = self.current(output)
        if path is None:
            raise FileNotFoundError(f"{output} of {self.run_dir} is not finished")
        reader = {
            "sample": lambda p: spread(csv_scan(self.spark, p, TRIP_CSV_SCHEMA)),
            "column_counts": lambda p: csv_scan(self.spark, p, COUNTS_SCHEMA),
            "encoded_sample": lambda p: spread(csv_scan(self.spark, p, ENCODED_SCHEMA)),
            "price_histogram": lambda p: self.spark.read.schema(HISTOGRAM_SCHEMA).parquet(p),
            "correlation": lambda p: self.spark.read.schema(CORRELATION_SCHEMA).parquet(p),
        }[output]
        if path not in self._opened:
            self._opened[path] = reader(path)
        return self._opened[path]

    # ---- producers, each reading the written output of the stage before ----

    def _sample(self, target: str) -> None:
        clean_trips(self.quotes, target, self.spec)

    def _column_counts(self, target: str) -> None:
        sample = self.read("sample").drop(self.spec.key)
        value_counts_sink(value_counts(sample, list(self.spec.trip_columns)), target)

    def _encoded_sample(self, target: str) -> None:
        encoder, encoded = encode_rows(self.read("sample"), self.spec)
        save_encoder(self.spark, encoder, f"{target}-encoder")
        csv_sink(encoded.select(*[f.name for f in ENCODED_SCHEMA.fields]), target, single_file=True, keep_spaces=True, stored=True)

    def encoder(self) -> TripEncoder:
        """The encoder that the encoded sample was made with."""
        return load_encoder(self.spark, f"{self.current('encoded_sample')}-encoder", self.spec)

    def _price_histogram(self, target: str) -> None:
        histogram(self.read("encoded_sample"), self.spec.price, 50).write.parquet(target)

    def _correlation(self, target: str) -> None:
        correlation_matrix(self.read("encoded_sample"), self.spec.code_columns).write.parquet(target)

    def producer(self, output: str) -> Callable[[str], None]:
        return getattr(self, f"_{output}")

    def run(self, resume: bool = False, stop_after: str | None = None, overwrite: bool = False) -> DataFrame:
        """Produce the outputs in order; with ``resume`` skip those already committed.

        A folder that already holds outputs is refused unless ``resume`` (finish it) or ``overwrite``
        (produce every output again as a newer attempt; the older attempts stay but are no longer read).
        Returns ``(output, rows, rerun)``; ``rows`` counts the committed output's rows.
        """
        if not (resume or overwrite) and any(self.current(o) for o in OUTPUTS):
            raise FileExistsError(f"{self.run_dir} already holds a run; pass resume=True to finish it")
        produced = {}
        for output in OUTPUTS:
            if overwrite or self.current(output) is None:
                target = new_attempt(self.path(output))
                log.info("producing %s into %s", output, target)
                self.producer(output)(target)
                produced[output] = True
            else:
                produced[output] = False
            if output == stop_after:
                break
        rows = []
        for output in OUTPUTS:
            if self.current(output) is not None:
                n = self.read(output).count()
                rows.append((output, int(n), produced.get(output, False)))
        return self.spark.createDataFrame(rows, "output string, rows bigint, rerun boolean")


def run_preparation(spark: SparkSession, quotes: DataFrame, run_dir: str, resume: bool = False,
                    stop_after: str | None = None, overwrite: bool = False) -> DataFrame:
    return PreparationRun(spark, quotes, run_dir).run(resume=resume, stop_after=stop_after, overwrite=overwrite)


# ---- queries -------------------------------------------------------------------------------------


def prepare_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    run_dir = new_work_dir(spark, "Result")
    if path_exists(spark, run_dir):
        raise FileExistsError(run_dir)
    out = run_preparation(spark, read_quotes(spark, data_dir), run_dir)
    return out.select("output", "rows")


def profile_sample_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the cleaned sample's columns, written one CSV folder per column."""
    spec = TRIPS
    sample = sample_trips_of(read_quotes(spark, data_dir), spec).drop(spec.key)
    counts = value_counts(sample, list(spec.trip_columns))
    value_counts_sink(counts, new_work_dir(spark, "column-counts"))
    return counts.select("column_name", "id", "value", "count")


def resume_run(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    """Finish a stopped preparation run in ``run_dir``."""
    return run_preparation(spark, read_quotes(spark, data_dir), run_dir, resume=True)


# ---- result SQL (DuckDB, tables registered as views under their names) ------------------------


def _text_sql(col: str, is_double: bool) -> str:
    if is_double:
        return f"CASE WHEN (CAST({col} AS VARCHAR) = 'nan') THEN 'NaN' ELSE CAST({col} AS VARCHAR) END"
    return col


_SAMPLE = f"""WITH {VALID_TRIPS_CTE}, sample AS MATERIALIZED (
  SELECT * FROM valid WHERE {keyed_uniform_sql(1)} < 0.05
), long AS (
  {' UNION ALL '.join(f"SELECT '{c}' AS column_name, {_text_sql(c, c in ('duration', 'price'))} AS value FROM sample"
                      for c in TRIPS.trip_columns)}
), counts AS (
  SELECT column_name, value, count(*) AS count FROM long GROUP BY column_name, value
)"""

PROFILE_SAMPLE_COLUMNS_SQL = f"""{_SAMPLE}
SELECT column_name,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC NULLS LAST) - 1 AS BIGINT)
       AS id, value, count
FROM counts"""

PREPARE_TRIPS_SQL = f"""{_SAMPLE}
SELECT 'sample' AS output, (SELECT count(*) FROM sample) AS rows
UNION ALL SELECT 'column_counts', (SELECT count(*) FROM counts)
UNION ALL SELECT 'encoded_sample', (SELECT count(*) FROM sample)
UNION ALL SELECT 'price_histogram',
  CASE WHEN (SELECT count(*) FROM sample WHERE NOT (CAST(price AS VARCHAR) = 'nan')) > 0 THEN 50 ELSE 0 END
UNION ALL SELECT 'correlation', 36"""
