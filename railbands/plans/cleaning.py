"""Cleaning: raw quotes to the working set of valid flexible-fare trips and its reproducible sample.

Every function named like a query takes ``(spark, data_dir)``, where ``data_dir`` holds the quote tables
as Parquet, and returns a lazy DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railbands.functions.keyed import keyed_uniform
from railbands.functions.parsing import parse_wallclock, truncate_to_int
from railbands.operators.numbering import row_index
from railbands.operators.relational import (
    dedupe_by_key,
    drop_columns,
    filter_equals,
    filter_nonzero,
    filter_not_null,
    preview_rows,
    select_columns,
)
from railbands.operators.sampling import sample_rows, split_side
from railbands.session import new_work_dir
from railbands.sources.csv_io import csv_scan, csv_sink
from railbands.sources.tables import QUOTE_SCHEMA, read_quotes
from railbands.spec import TRIPS, TripSpec

log = logging.getLogger(__name__)


# The working-set rule as Spark SQL, for callers who keep their rules as SQL; ``valid_rows`` is the same
# plan built from column expressions.
VALID_ROWS_SPARK_SQL = """
SELECT * FROM {quotes}
WHERE vehicle_class IS NOT NULL AND price IS NOT NULL AND fare IS NOT NULL
  AND price <> 0 AND fare = 'Flexible'"""


def valid_rows(quotes: DataFrame, spec: TripSpec = TRIPS) -> DataFrame:
    """Quotes whose required columns are non-NULL, whose price is not 0 and whose fare is exactly the
    kept fare.  NaN and negative prices and repeated rows stay."""
    df = filter_not_null(quotes, spec.required)
    df = filter_nonzero(df, spec.price)
    return filter_equals(df, spec.fare, spec.fare_value)


def valid_trips(quotes: DataFrame, spec: TripSpec = TRIPS) -> DataFrame:
    """The working set: valid rows with the key and the trip columns, all unchanged."""
    return select_columns(valid_rows(quotes, spec), [spec.key, *spec.trip_columns])


def sample_trips_of(quotes: DataFrame, spec: TripSpec = TRIPS) -> DataFrame:
    """The keyed sample of the working set (sampling before any sort, so no sort of the full set)."""
    return sample_rows(valid_trips(quotes, spec), spec.sample_fraction, spec.sample_seed, key=spec.key)


TRIP_CSV_SCHEMA = T.StructType([QUOTE_SCHEMA[c] for c in ("id", *TRIPS.trip_columns)])


def clean_trips(quotes: DataFrame, out_path: str, spec: TripSpec = TRIPS, mode: str = "errorifexists") -> None:
    """The cleaning job: write the sample as one UTF-8 CSV file with a header, in ascending price order.

    Fails if ``out_path`` exists unless ``mode='overwrite'``.
    """
    sample = sample_trips_of(quotes, spec).orderBy(F.col(spec.price).asc(), F.col(spec.key).asc())
    csv_sink(sample, out_path, single_file=True, mode=mode, keep_spaces=True)


def read_trips_csv(spark: SparkSession, path: str) -> DataFrame:
    return csv_scan(spark, path, TRIP_CSV_SCHEMA)


# ---- queries -------------------------------------------------------------------------------------


def valid_flexible_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_trips(read_quotes(spark, data_dir))


def drop_unused_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_columns(read_quotes(spark, data_dir), TRIPS.unused)


def sample_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed 5% Bernoulli sample of the raw quotes with each row's uniform number."""
    quotes = read_quotes(spark, data_dir)
    s = TRIPS
    u = keyed_uniform(F.col(s.key), s.sample_seed)
    return quotes.select(s.key, "insert_date", u.alias("u")).where(F.col("u") < F.lit(s.sample_fraction))


def split_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    s = TRIPS
    ids = valid_trips(read_quotes(spark, data_dir)).select(s.key).distinct()
    return ids.select(s.key, split_side(s.key, s.split_seed, s.linear_train_share).alias("side_75"),
                      split_side(s.key, s.split_seed, s.tree_train_share).alias("side_70"))


def dedupe_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_by_key(read_quotes(spark, data_dir), [TRIPS.key])


def number_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    s = TRIPS
    trips = valid_trips(read_quotes(spark, data_dir)).select(s.key, s.price)
    numbered = row_index(trips, [F.col(s.price).asc(), F.col(s.key).asc()], name="row_num")
    return numbered.select("row_num", s.key, s.price)


def cheapest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    s = TRIPS
    trips = valid_trips(read_quotes(spark, data_dir))
    top = preview_rows(trips, 10, [F.col(s.price).asc(), F.col(s.key).asc()])
    return top.select("position", s.key, "origin", "destination", s.price)


def parse_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    quotes = read_quotes(spark, data_dir)
    return quotes.select("id", parse_wallclock(F.col("departure")).alias("departure_time"),
                         parse_wallclock(F.col("arrival")).alias("arrival_time"))


def cast_trip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    quotes = read_quotes(spark, data_dir)
    return quotes.select("id", truncate_to_int(F.col("price")).alias("price_int"),
                         truncate_to_int(F.col("duration")).alias("duration_int"))


def write_trips_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the working set as CSV with a header and return what reads back."""
    out = new_work_dir(spark, "trips-csv")
    csv_sink(valid_flexible_fares(spark, data_dir), out)
    return read_trips_csv(spark, out)


def clean_sample_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job into a fresh folder; return the sample rows with their values unchanged."""
    out = new_work_dir(spark, "sample")
    quotes = read_quotes(spark, data_dir)
    clean_trips(quotes, out)
    log.info("cleaned sample written to %s", out)
    return sample_trips_of(quotes)


# ---- result SQL (DuckDB, tables registered as views under their names) ------------------------
# NaN is tested through its text form: predicates such as isnan() can be pushed into DuckDB's Parquet
# scan, whose min/max statistics do not account for NaN.

VALID_TRIPS_CTE = """valid AS (
  SELECT id, origin, destination, departure, arrival, duration, vehicle_type, vehicle_class, price
  FROM ticket_quotes
  WHERE vehicle_class IS NOT NULL AND price IS NOT NULL AND fare IS NOT NULL
    AND price <> 0 AND fare = 'Flexible'
)"""


def keyed_uniform_sql(seed: int, key: str = "id") -> str:
    """DuckDB text of ``functions.keyed.keyed_uniform``."""
    return f"(CAST(concat('0x', substr(md5(concat('{seed}:', CAST({key} AS VARCHAR))), 1, 8)) AS BIGINT) / 4294967296.0)"


VALID_FLEXIBLE_FARES_SQL = f"WITH {VALID_TRIPS_CTE} SELECT * FROM valid"

DROP_UNUSED_COLUMNS_SQL = """
SELECT origin, destination, departure, arrival, duration, vehicle_type, vehicle_class, price, fare
FROM ticket_quotes"""

SAMPLE_TRIPS_SQL = f"""
SELECT id, insert_date, u FROM (SELECT id, insert_date, {keyed_uniform_sql(1)} AS u FROM ticket_quotes)
WHERE u < 0.05"""

CLEAN_SAMPLE_TRIPS_SQL = f"WITH {VALID_TRIPS_CTE} SELECT * FROM valid WHERE {keyed_uniform_sql(1)} < 0.05"

SPLIT_TRIPS_SQL = f"""
WITH {VALID_TRIPS_CTE}, ids AS (SELECT DISTINCT id FROM valid)
SELECT id,
       CASE WHEN {keyed_uniform_sql(7)} < 0.75 THEN 'train' ELSE 'test' END AS side_75,
       CASE WHEN {keyed_uniform_sql(7)} < 0.70 THEN 'train' ELSE 'test' END AS side_70
FROM ids"""

DEDUPE_QUOTES_SQL = """
SELECT * FROM ticket_quotes QUALIFY row_number() OVER (PARTITION BY id) = 1"""

NUMBER_TRIPS_SQL = f"""
WITH {VALID_TRIPS_CTE}
SELECT CAST(row_number() OVER (ORDER BY price, id) - 1 AS BIGINT) AS row_num, id, price FROM valid"""

CHEAPEST_TRIPS_SQL = f"""
WITH {VALID_TRIPS_CTE}
SELECT CAST(row_number() OVER (ORDER BY price, id) AS INTEGER) AS position, id, origin, destination, price
FROM valid QUALIFY position <= 10"""

_WALLCLOCK_SQL = "'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'"

PARSE_TRIP_TIMES_SQL = f"""
SELECT id,
  CASE WHEN regexp_full_match(departure, {_WALLCLOCK_SQL})
       THEN try_strptime(departure, '%Y-%m-%d %H:%M:%S') END AS departure_time,
  CASE WHEN regexp_full_match(arrival, {_WALLCLOCK_SQL})
       THEN try_strptime(arrival, '%Y-%m-%d %H:%M:%S') END AS arrival_time
FROM ticket_quotes"""

CAST_TRIP_CODES_SQL = """
SELECT id,
  CASE WHEN (CAST(price AS VARCHAR) = 'nan') THEN NULL ELSE TRY_CAST(trunc(price) AS INTEGER) END AS price_int,
  CASE WHEN (CAST(duration AS VARCHAR) = 'nan') THEN NULL ELSE TRY_CAST(trunc(duration) AS INTEGER) END AS duration_int
FROM ticket_quotes"""

WRITE_TRIPS_CSV_SQL = f"""
WITH {VALID_TRIPS_CTE}
SELECT id, nullif(trim(origin), '') AS origin, nullif(trim(destination), '') AS destination,
       nullif(trim(departure), '') AS departure, nullif(trim(arrival), '') AS arrival, duration,
       nullif(trim(vehicle_type), '') AS vehicle_type, nullif(trim(vehicle_class), '') AS vehicle_class, price
FROM valid"""


def fare_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare texts that spell the kept fare with other case or surrounding spaces, which the exact rule
    leaves out: ``(fare, quotes, valid_otherwise)``, the second counting the rows that would otherwise be
    valid (required columns present, non-zero price).  The exact spelling itself is listed too."""
    s = TRIPS
    quotes = read_quotes(spark, data_dir)
    variant = F.lower(F.trim(F.col(s.fare))) == F.lit(s.fare_value.lower())
    otherwise = filter_nonzero(filter_not_null(quotes, s.required), s.price).select(s.fare, F.lit(1).alias("_ok"))
    rows = quotes.where(variant).groupBy(s.fare).agg(F.count(F.lit(1)).alias("quotes"))
    ok = otherwise.where(variant).groupBy(s.fare).agg(F.count(F.lit(1)).alias("valid_otherwise"))
    return rows.join(ok, s.fare, "left").select(
        s.fare, "quotes", F.coalesce("valid_otherwise", F.lit(0)).cast("long").alias("valid_otherwise"))


FARE_SPELLING_VARIANTS_SQL = """
SELECT fare, count(*) AS quotes,
       count(*) FILTER (WHERE vehicle_class IS NOT NULL AND price IS NOT NULL AND price <> 0) AS valid_otherwise
FROM ticket_quotes WHERE lower(trim(fare)) = 'flexible' GROUP BY fare"""
