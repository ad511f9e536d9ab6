"""Reports for travellers and for those who run the scrapers: cheapest offers, when to book, bad quotes, scrapers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbands.functions.parsing import parse_wallclock
from railbands.operators.joins import join_null_safe
from railbands.operators.relational import dedupe_by_key, flatten_struct, sql_view
from railbands.plans.cleaning import valid_rows
from railbands.session import ensure_checkpoint_dir, new_work_dir
from railbands.sources.tables import read_quotes, read_table
from railbands.spec import TRIPS

log = logging.getLogger(__name__)

# Offers and requests of one route, seat class and travel day pass by in the order of time, so each request sees the
# offers before it without being joined with every one of them.
CHEAPEST_OFFERS = """
WITH events AS (
  SELECT origin, destination, vehicle_class, to_date(departure) AS day, insert_date AS at,
         struct(price, id AS quote_id) AS offer, NULL AS request
  FROM {quotes}
  WHERE price > 0 AND NOT isnan(price) AND departure IS NOT NULL
    AND origin IS NOT NULL AND destination IS NOT NULL AND vehicle_class IS NOT NULL
  UNION ALL
  SELECT origin, destination, vehicle_class, to_date(departure), requested_at, NULL, struct(request_id) FROM {requests}
), seen AS (
  SELECT request, count(offer) OVER earlier AS offers, min(offer) OVER earlier AS best
  FROM events
  WINDOW earlier AS (PARTITION BY origin, destination, vehicle_class, day ORDER BY at)
)
SELECT request.request_id, offers, best.quote_id, best.price FROM seen WHERE request IS NOT NULL"""


def find_cheapest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every requested trip the cheapest quote known by then, on the same route, day and seat class."""
    quotes = read_quotes(spark, data_dir).select(
        "id", "origin", "destination", "vehicle_class", "price", "insert_date", parse_wallclock("departure").alias("departure"))
    return sql_view(spark, CHEAPEST_OFFERS, quotes=dedupe_by_key(quotes, ["id"]), requests=read_table(spark, data_dir, "quote_requests"))


def scraper_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes, missing prices, mean response time and cache hits of each scraper, from the details it leaves."""
    quotes = dedupe_by_key(read_quotes(spark, data_dir).select("id", "price", "meta"), ["id"])
    field = lambda name, kinds, to: F.expr(
        f"CASE WHEN schema_of_variant(variant_get(details, '$.{name}', 'variant')) RLIKE '^({kinds})' "
        f"THEN variant_get(details, '$.{name}', '{to}') END").alias(name)
    # An array as the top level has no named fields, so only objects pass.
    read = quotes.select("price", F.try_parse_json("meta").alias("details")).where("details is not null").select(
        "price", F.struct(field("scraper", "STRING", "string"), field("latency_ms", "BIGINT|DECIMAL|DOUBLE|FLOAT", "double"),
                          field("cache", "STRING", "string")).alias("details"))
    return flatten_struct(read, "details").where("scraper is not null").groupBy("scraper").agg(
        F.count("*").alias("quotes"), F.count_if(F.col("price").isNull()).alias("no_price"),
        F.avg("latency_ms").alias("mean_latency_ms"), F.count_if(F.col("cache") == "hit").alias("cache_hits"))


def audit_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes with an impossible price or contradictory times, with the reasons; both they and the others are written."""
    ensure_checkpoint_dir(spark)
    departs, arrives = parse_wallclock("departure"), parse_wallclock("arrival")
    minutes = F.timestamp_diff("SECOND", departs, arrives) / 60
    faults = {
        "arrival": F.col("arrival").isNotNull() & arrives.isNull(),
        "departure": F.col("departure").isNotNull() & departs.isNull(),
        "duration": ~F.isnan("duration") & (F.abs(minutes - 60 * F.col("duration")) > 1),
        "price": (F.col("price") <= 0) | F.isnan("price"),
    }
    reasons = F.array_compact(F.array(*[F.when(found, F.lit(name)) for name, found in faults.items()]))
    judged = dedupe_by_key(read_quotes(spark, data_dir), ["id"]).withColumn("reasons", reasons).checkpoint()
    out = new_work_dir(spark, "audit")
    judged.where(F.size("reasons") == 0).drop("reasons").write.parquet(f"{out}/passed")
    judged.where(F.size("reasons") > 0).write.parquet(f"{out}/set-aside")
    log.info("audited quotes written under %s", out)
    return spark.read.parquet(f"{out}/set-aside").select("id", "reasons", "price", "departure", "arrival", "duration")


def price_by_days_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fares compare with the usual price of their trip, by the days left until departure."""
    trips = dedupe_by_key(valid_rows(read_quotes(spark, data_dir)), ["id"])
    ahead = F.timestamp_diff("SECOND", F.col("insert_date"), parse_wallclock("departure"))
    trips = trips.where((F.col("price") > 0) & (F.col("price") < float("inf")) & (F.col("insert_date") <= parse_wallclock("departure"))).select(
        *TRIPS.categorical, "price", F.floor(ahead / 86400).cast("int").alias("days_ahead"))
    usual = trips.groupBy(*TRIPS.categorical).agg(F.avg("price").alias("usual"))
    return join_null_safe(trips, usual, TRIPS.categorical).groupBy("days_ahead").agg(
        F.count("*").alias("trips"), F.avg(F.col("price") / F.col("usual")).alias("price_ratio"))


# ---- result SQL (DuckDB, tables registered as views under their names) ------------------------

_TIME = "'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'"
_QUOTES = f"""quotes AS MATERIALIZED (
  SELECT *, CASE WHEN regexp_full_match(departure, {_TIME}) THEN try_strptime(departure, '%Y-%m-%d %H:%M:%S') END AS departs,
         CASE WHEN regexp_full_match(arrival, {_TIME}) THEN try_strptime(arrival, '%Y-%m-%d %H:%M:%S') END AS arrives,
         CAST(price AS VARCHAR) = 'nan' AS nan_price
  FROM ticket_quotes QUALIFY row_number() OVER (PARTITION BY id) = 1
)"""

FIND_CHEAPEST_OFFERS_SQL = f"""WITH {_QUOTES}
SELECT r.request_id, count(q.id) AS offers, arg_min(q.id, (q.price, q.id)) AS quote_id, min(q.price) AS price
FROM quote_requests r LEFT JOIN quotes q ON q.origin = r.origin AND q.destination = r.destination
  AND q.vehicle_class = r.vehicle_class AND CAST(q.departs AS DATE) = CAST(r.departure AS DATE)
  AND q.insert_date <= r.requested_at AND q.price > 0 AND NOT q.nan_price
GROUP BY r.request_id"""

SCRAPER_REPORT_SQL = f"""WITH {_QUOTES}, details AS (SELECT price, try_cast(meta AS JSON) AS d FROM quotes)
SELECT d->>'$.scraper' AS scraper, count(*) AS quotes, count(*) FILTER (WHERE price IS NULL) AS no_price,
       avg(CAST(d->'$.latency_ms' AS DOUBLE)) FILTER (WHERE json_type(d, '$.latency_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS mean_latency_ms,
       count(*) FILTER (WHERE json_type(d, '$.cache') = 'VARCHAR' AND d->>'$.cache' = 'hit') AS cache_hits
FROM details WHERE json_type(d, '$.scraper') = 'VARCHAR' GROUP BY 1"""

AUDIT_QUOTES_SQL = f"""WITH {_QUOTES}, judged AS (
  SELECT id, list_filter([
      CASE WHEN arrival IS NOT NULL AND arrives IS NULL THEN 'arrival' END,
      CASE WHEN departure IS NOT NULL AND departs IS NULL THEN 'departure' END,
      CASE WHEN CAST(duration AS VARCHAR) <> 'nan' AND abs(epoch(arrives - departs) / 60 - 60 * duration) > 1 THEN 'duration' END,
      CASE WHEN price <= 0 OR nan_price THEN 'price' END], lambda x: x IS NOT NULL) AS reasons, price, departure, arrival, duration
  FROM quotes)
SELECT * FROM judged WHERE len(reasons) > 0"""

PRICE_BY_DAYS_AHEAD_SQL = f"""WITH {_QUOTES}, trips AS MATERIALIZED (
  SELECT price, CAST(floor(epoch(departs - insert_date) / 86400) AS INTEGER) AS days_ahead,
         avg(price) OVER (PARTITION BY origin, destination, vehicle_type, vehicle_class) AS usual
  FROM quotes WHERE vehicle_class IS NOT NULL AND fare = 'Flexible' AND price > 0 AND NOT nan_price
    AND price < CAST('inf' AS DOUBLE) AND insert_date <= departs)
SELECT days_ahead, count(*) AS trips, avg(price / usual) AS price_ratio FROM trips GROUP BY days_ahead"""
