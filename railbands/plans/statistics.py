"""Statistics of the working set: band cuts, bands, ranges, histograms, profiles and route summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railbands.functions.bands import band_count, drop_repeated, nudge_repeated
from railbands.models.encoding import fit_cuts
from railbands.operators.histogram import edge_histogram, fit_bins, histogram, histogram_markers, value_range
from railbands.operators.profiling import value_counts
from railbands.operators.quantiles import approx_quantiles, exact_quantiles
from railbands.plans.cleaning import VALID_TRIPS_CTE, valid_trips
from railbands.sources.tables import read_quotes, read_table
from railbands.spec import TRIPS

CUT_SCHEMA = T.StructType([
    T.StructField("cut_index", T.IntegerType()),
    T.StructField("cut", T.DoubleType()),
    T.StructField("split", T.DoubleType()),
])
DECILE_SCHEMA = T.StructType([
    T.StructField("cut_index", T.IntegerType()),
    T.StructField("cut", T.DoubleType()),
    T.StructField("kept", T.BooleanType()),
])


def nudged_cut_table(spark: SparkSession, cuts: list[float], step: float = TRIPS.nudge_step) -> DataFrame:
    """``(cut_index, cut, split)`` from exact cuts; ``split`` applies the repeated-cut nudge."""
    splits = nudge_repeated(cuts, step)
    return spark.createDataFrame([(i + 1, c, s) for i, (c, s) in enumerate(zip(cuts, splits))], CUT_SCHEMA)


def valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_trips(read_quotes(spark, data_dir))


def price_splits(trips: DataFrame) -> list[float]:
    return nudge_repeated(fit_cuts(trips, TRIPS.price, TRIPS.price_bands), TRIPS.nudge_step)


def banded(trips: DataFrame) -> DataFrame:
    """Trips with ``label``: the number of nudged price splits <= price (NULL for NaN)."""
    return trips.withColumn(TRIPS.label, band_count(F.col(TRIPS.price), price_splits(trips)))


# ---- queries -------------------------------------------------------------------------------------


def price_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price bands of valid flexible-fare trips and how many trips fall in each."""
    bands = banded(valid(spark, data_dir)).where(F.col(TRIPS.label).isNotNull())
    return bands.groupBy(TRIPS.label).agg(
        F.count(F.lit(1)).alias("trips"), F.min(TRIPS.price).alias("min_price"),
        F.max(TRIPS.price).alias("max_price"))


def route_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, price range and price bands of each route, to see which routes a single band covers."""
    bands = banded(valid(spark, data_dir)).where(F.col(TRIPS.label).isNotNull())
    # Counted per band first, so that a busy route is reduced in every task.
    return bands.groupBy("origin", "destination", TRIPS.label).agg(
        F.count(F.lit(1)).alias("n"), F.min(TRIPS.price).alias("low"), F.max(TRIPS.price).alias("high"),
    ).groupBy("origin", "destination").agg(
        F.sum("n").alias("trips"), F.min("low").alias("min_price"), F.max("high").alias("max_price"),
        F.min(TRIPS.label).alias("min_label"), F.max(TRIPS.label).alias("max_label"),
        F.count(F.lit(1)).cast("int").alias("bands"))


def price_band_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    cuts = fit_cuts(valid(spark, data_dir), TRIPS.price, TRIPS.price_bands)
    return nudged_cut_table(spark, cuts)


def order_price_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_table(spark, data_dir, "orders")
    return nudged_cut_table(spark, fit_cuts(orders, "o_totalprice", 15))


def duration_decile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    cuts = fit_cuts(valid(spark, data_dir), TRIPS.duration, TRIPS.duration_buckets)
    return spark.createDataFrame([(i + 1, c, k) for i, (c, k) in enumerate(drop_repeated(cuts))], DECILE_SCHEMA)


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return banded(valid(spark, data_dir)).select(TRIPS.key, TRIPS.price, TRIPS.label)


def duration_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = valid(spark, data_dir)
    cuts = fit_cuts(trips, TRIPS.duration, TRIPS.duration_buckets)
    kept = [c for c, k in drop_repeated(cuts) if k]
    return trips.select(TRIPS.key, TRIPS.duration,
                        band_count(F.col(TRIPS.duration), kept).alias(TRIPS.bucket_column))


def band_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    bands = banded(valid(spark, data_dir)).where(F.col(TRIPS.label).isNotNull())
    return bands.groupBy(TRIPS.label, "vehicle_class").agg(F.count(F.lit(1)).alias("trips"))


def price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    r = value_range(valid(spark, data_dir), TRIPS.price)
    return r.select(F.col("min_value").alias("min_price"), F.col("max_value").alias("max_price"), "n")


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram(valid(spark, data_dir), TRIPS.price, 50)


def event_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram(read_table(spark, data_dir, "events"), "value", 50, finite=True)


def histogram_band_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = valid(spark, data_dir)
    edges = fit_bins(trips, TRIPS.price, 50)
    schema = "marker_index int, value double, bin int"
    if edges is None:
        return spark.createDataFrame([], schema)
    cuts = fit_cuts(trips, TRIPS.price, TRIPS.price_bands)
    maximum = value_range(trips, TRIPS.price).first()["max_value"]
    return histogram_markers(spark, cuts, maximum, edges)


def band_edge_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = valid(spark, data_dir)
    r = value_range(trips, TRIPS.price).first()
    if not r["n"]:
        return spark.createDataFrame([], "bin int, bin_lo double, bin_hi double, count bigint")
    cuts = fit_cuts(trips, TRIPS.price, TRIPS.price_bands)
    return edge_histogram(trips, TRIPS.price, cuts, r["min_value"], r["max_value"])


def route_band_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact price cuts per route; the hot route is spread over value ranges, never sorted in one task."""
    return exact_quantiles(valid(spark, data_dir), TRIPS.price, TRIPS.price_bands,
                           group_cols=["origin", "destination"])


def route_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    p = F.col(TRIPS.price)
    num = F.when(~F.isnan(p), p)
    return valid(spark, data_dir).groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("trips"), F.min(num).alias("min_price"), F.max(num).alias("max_price"),
        F.avg(num).alias("avg_price"))


def approx_price_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_quantiles(valid(spark, data_dir), TRIPS.price, TRIPS.price_bands, 0.001)


def approx_duration_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_quantiles(valid(spark, data_dir), TRIPS.duration, TRIPS.duration_buckets, 0.001)


def column_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_counts(read_quotes(spark, data_dir))


# ---- result SQL (DuckDB, tables registered as views under their names) ------------------------


def _ranked_cuts_sql(source: str, column: str, k: int, prefix: str) -> str:
    """CTEs ``<prefix>_ranked`` and ``<prefix>_cuts(cut_index, cut)``: exact cuts by integer rank."""
    return f"""{prefix}_ranked AS MATERIALIZED (
  SELECT {column} AS v, row_number() OVER (ORDER BY {column}) AS rn, count(*) OVER () AS n
  FROM {source} WHERE {column} IS NOT NULL AND NOT (CAST({column} AS VARCHAR) = 'nan')
), {prefix}_cuts AS MATERIALIZED (
  SELECT CAST(t.i AS INTEGER) AS cut_index, r.v AS cut
  FROM {prefix}_ranked r JOIN range(1, {k}) t(i) ON r.rn = (t.i * r.n + {k - 1}) // {k}
)"""


def _nudged_sql(prefix: str, step: float = TRIPS.nudge_step) -> str:
    """CTEs ``<prefix>_rec`` and ``<prefix>_splits(cut_index, cut, split)``: the cascading nudge."""
    return f"""{prefix}_rec AS (
  SELECT 0 AS i, []::DOUBLE[] AS splits
  UNION ALL
  SELECT r.i + 1, list_append(r.splits, list_reduce(list_prepend(c.cut, r.splits),
         lambda acc, e: CASE WHEN e = acc THEN acc + {step!r}::DOUBLE ELSE acc END))
  FROM {prefix}_rec r JOIN {prefix}_cuts c ON c.cut_index = r.i + 1
), {prefix}_splits AS (
  SELECT c.cut_index, c.cut, f.splits[c.cut_index] AS split
  FROM {prefix}_cuts c, (SELECT splits FROM {prefix}_rec ORDER BY i DESC LIMIT 1) f
)"""


_VALID = "WITH RECURSIVE " + VALID_TRIPS_CTE
_PRICE_SPLITS = f"{_VALID}, {_ranked_cuts_sql('valid', 'price', 15, 'p')}, {_nudged_sql('p')}"
_BANDED = f"""{_PRICE_SPLITS}, p_final AS MATERIALIZED (
  SELECT splits FROM p_rec ORDER BY i DESC LIMIT 1
), banded AS (
  SELECT v.*, CASE WHEN (CAST(v.price AS VARCHAR) = 'nan') THEN NULL
    ELSE CAST(len(list_filter(f.splits, lambda s: s <= v.price)) AS INTEGER) END AS label
  FROM valid v, p_final f
)"""
_DURATION_CUTS = f"""{_VALID}, {_ranked_cuts_sql('valid', 'duration', 10, 'd')}, d_kept AS (
  SELECT cut_index, cut, coalesce(cut <> lag(cut) OVER (ORDER BY cut_index), true) AS kept FROM d_cuts
)"""
_PRICE_BINS = """bounds AS (
  SELECT CASE WHEN min(price) = max(price) THEN min(price) - 0.5 ELSE min(price) END AS lo,
         CASE WHEN min(price) = max(price) THEN max(price) + 0.5 ELSE max(price) END AS hi
  FROM prices HAVING count(*) > 0
), edges AS (
  SELECT lo, (hi - lo) / 50 AS w FROM bounds
)"""

PRICE_BAND_SUMMARY_SQL = f"""{_BANDED}
SELECT label, count(*) AS trips, min(price) AS min_price, max(price) AS max_price
FROM banded WHERE label IS NOT NULL GROUP BY label"""

PRICE_BAND_CUTS_SQL = f"{_PRICE_SPLITS} SELECT cut_index, cut, split FROM p_splits"

ORDER_PRICE_CUTS_SQL = f"""WITH RECURSIVE {_ranked_cuts_sql('orders', 'o_totalprice', 15, 'p')}, {_nudged_sql('p')}
SELECT cut_index, cut, split FROM p_splits"""

DURATION_DECILE_CUTS_SQL = f"{_DURATION_CUTS} SELECT cut_index, cut, kept FROM d_kept"

PRICE_BANDS_SQL = f"{_BANDED} SELECT id, price, label FROM banded"

DURATION_BUCKETS_SQL = f"""{_DURATION_CUTS}
SELECT v.id, v.duration,
  CASE WHEN v.duration IS NULL OR (CAST(v.duration AS VARCHAR) = 'nan') THEN NULL
       ELSE CAST((SELECT count(*) FROM d_kept k WHERE k.kept AND k.cut <= v.duration) AS INTEGER) END
  AS duration_buckets
FROM valid v"""

BAND_CLASS_COUNTS_SQL = f"""{_BANDED}
SELECT label, vehicle_class, count(*) AS trips FROM banded WHERE label IS NOT NULL GROUP BY label, vehicle_class"""

PRICE_RANGE_SQL = f"""{_VALID}
SELECT min(price) AS min_price, max(price) AS max_price, count(*) AS n
FROM valid WHERE price IS NOT NULL AND NOT (CAST(price AS VARCHAR) = 'nan')"""

PRICE_HISTOGRAM_SQL = f"""{_VALID}, prices AS (
  SELECT price FROM valid WHERE price IS NOT NULL AND NOT (CAST(price AS VARCHAR) = 'nan')
), {_PRICE_BINS}, counts AS (
  SELECT CAST(least(greatest(floor((p.price - e.lo) / e.w), 0), 49) AS INTEGER) AS bin, count(*) AS n
  FROM prices p, edges e GROUP BY 1
)
SELECT CAST(b.i AS INTEGER) AS bin, e.lo + b.i * e.w AS bin_lo, e.lo + (b.i + 1) * e.w AS bin_hi,
       coalesce(c.n, 0) AS count
FROM edges e CROSS JOIN range(0, 50) b(i) LEFT JOIN counts c ON c.bin = b.i"""

EVENT_VALUE_HISTOGRAM_SQL = """WITH prices AS (
  SELECT value AS price FROM events WHERE value IS NOT NULL AND NOT (CAST(value AS VARCHAR) = 'nan') AND NOT isinf(value)
), """ + _PRICE_BINS + """, counts AS (
  SELECT CAST(least(greatest(floor((p.price - e.lo) / e.w), 0), 49) AS INTEGER) AS bin, count(*) AS n
  FROM prices p, edges e GROUP BY 1
)
SELECT CAST(b.i AS INTEGER) AS bin, e.lo + b.i * e.w AS bin_lo, e.lo + (b.i + 1) * e.w AS bin_hi,
       coalesce(c.n, 0) AS count
FROM edges e CROSS JOIN range(0, 50) b(i) LEFT JOIN counts c ON c.bin = b.i"""

HISTOGRAM_BAND_MARKERS_SQL = f"""{_VALID}, {_ranked_cuts_sql('valid', 'price', 15, 'p')}, prices AS (
  SELECT price FROM valid WHERE price IS NOT NULL AND NOT (CAST(price AS VARCHAR) = 'nan')
), {_PRICE_BINS}, markers AS (
  SELECT cut_index AS marker_index, cut AS value FROM p_cuts
  UNION ALL SELECT CAST((SELECT count(*) FROM p_cuts) + 1 AS INTEGER), (SELECT max(price) FROM prices)
)
SELECT m.marker_index, m.value, CAST(least(greatest(floor((m.value - e.lo) / e.w), 0), 49) AS INTEGER) AS bin
FROM markers m, edges e"""

BAND_EDGE_HISTOGRAM_SQL = f"""{_VALID}, {_ranked_cuts_sql('valid', 'price', 15, 'p')}, prices AS (
  SELECT price FROM valid WHERE price IS NOT NULL AND NOT (CAST(price AS VARCHAR) = 'nan')
), edges AS (
  SELECT 0 AS e, min(price) AS x FROM prices HAVING count(*) > 0
  UNION ALL SELECT cut_index, cut FROM p_cuts
  UNION ALL SELECT (SELECT count(*) FROM p_cuts) + 1, max(price) FROM prices HAVING count(*) > 0
), bins AS (
  SELECT CAST(a.e AS INTEGER) AS bin, a.x AS bin_lo, b.x AS bin_hi FROM edges a JOIN edges b ON b.e = a.e + 1
), counts AS (
  SELECT CAST((SELECT count(*) FROM p_cuts c WHERE c.cut <= p.price) AS INTEGER) AS bin, count(*) AS n
  FROM prices p GROUP BY 1
)
SELECT b.bin, b.bin_lo, b.bin_hi, coalesce(c.n, 0) AS count FROM bins b LEFT JOIN counts c ON c.bin = b.bin"""

ROUTE_BAND_CUTS_SQL = f"""{_VALID}, ranked AS (
  SELECT origin, destination, price AS v,
         row_number() OVER (PARTITION BY origin, destination ORDER BY price) AS rn,
         count(*) OVER (PARTITION BY origin, destination) AS n
  FROM valid WHERE price IS NOT NULL AND NOT (CAST(price AS VARCHAR) = 'nan')
)
SELECT r.origin, r.destination, CAST(t.i AS INTEGER) AS cut_index, r.v AS cut
FROM ranked r JOIN range(1, 15) t(i) ON r.rn = (t.i * r.n + 14) // 15"""

COLUMN_VALUE_COUNTS_SQL = """WITH long AS (
  SELECT 'id' AS column_name, CAST(id AS VARCHAR) AS value FROM ticket_quotes
  UNION ALL SELECT 'company', company FROM ticket_quotes
  UNION ALL SELECT 'origin', origin FROM ticket_quotes
  UNION ALL SELECT 'destination', destination FROM ticket_quotes
  UNION ALL SELECT 'departure', departure FROM ticket_quotes
  UNION ALL SELECT 'arrival', arrival FROM ticket_quotes
  UNION ALL SELECT 'duration', CASE WHEN (CAST(duration AS VARCHAR) = 'nan') THEN 'NaN' ELSE CAST(duration AS VARCHAR) END
            FROM ticket_quotes
  UNION ALL SELECT 'vehicle_type', vehicle_type FROM ticket_quotes
  UNION ALL SELECT 'vehicle_class', vehicle_class FROM ticket_quotes
  UNION ALL SELECT 'price', CASE WHEN (CAST(price AS VARCHAR) = 'nan') THEN 'NaN' ELSE CAST(price AS VARCHAR) END FROM ticket_quotes
  UNION ALL SELECT 'fare', fare FROM ticket_quotes
  UNION ALL SELECT 'seats', CAST(seats AS VARCHAR) FROM ticket_quotes
  UNION ALL SELECT 'meta', meta FROM ticket_quotes
  UNION ALL SELECT 'insert_date', CAST(insert_date AS VARCHAR) FROM ticket_quotes
), counts AS (
  SELECT column_name, value, count(*) AS count FROM long GROUP BY column_name, value
)
SELECT column_name,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC NULLS LAST) - 1 AS BIGINT)
       AS id, value, count
FROM counts"""
