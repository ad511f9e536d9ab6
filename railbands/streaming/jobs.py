"""Structured Streaming versions of the cleaning, counting, scoring and ingestion jobs.

Every stream keeps its progress in a checkpoint folder, so a stopped query restarts where it stopped:

* stateless jobs (cleaning, scoring) append to a Parquet file sink, whose commit log makes the output
  exactly-once across restarts;
* running counts keep their totals in Spark's state store and append each batch's *updated* totals, tagged
  with the batch id, to a log table; the current table is the newest total per key.  A batch that is
  replayed after a failure writes the same totals again, so nothing is counted twice;
* CSV ingestion keeps each file's header in a table, types the lines of each batch with the batch job's parser,
  and writes good rows and rejected lines to tables of their own.

Counting streams keep no watermark on purpose: late quotes must still update the day they belong to, and
the state is bounded by the number of distinct keys (categories, or days x bands), not by the rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railbands.functions.bands import band_count, nudge_repeated
from railbands.models.encoding import fit_cuts
from railbands.operators.profiling import long_values
from railbands.plans import cleaning as _cleaning
from railbands.plans import price_models as _price_models
from railbands.plans import statistics as _statistics
from railbands.plans.cleaning import valid_rows, valid_trips
from railbands.plans.price_models import saved_request_scorer, score_requests
from railbands.session import new_work_dir
from railbands.sources.csv_io import is_file
from railbands.sources.deliveries import GOOD_SCHEMA, REJECT_SCHEMA, good_rows, header_lines, parse_lines, rejected_rows
from railbands.sources.tables import CSV_LINES_SCHEMA, QUOTE_SCHEMA, REQUEST_SCHEMA, read_quotes, table_path
from railbands.spec import TRIPS


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet folder (or a single Parquet file) read as a stream, ``files_per_batch`` files per batch.

    New files that appear in the folder are picked up by later batches.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def append_to_table(df: DataFrame, out: str, checkpoint: str, available_now: bool = True, partition_by=None):
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(out)


def log_updates(counts: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Append each batch's updated totals with its batch id to the log table at ``out``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(out)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_totals(spark: SparkSession, out: str, keys: list[str], value: str, schema: str) -> DataFrame:
    """The newest total per key from an update log (a replayed batch repeats identical totals)."""
    log = spark.read.schema(f"{schema}, batch_id bigint").parquet(out)
    return log.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value))


# ---- cleaning ------------------------------------------------------------------------------------


def start_clean_quotes(quotes: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    return append_to_table(valid_trips(quotes), out, checkpoint, available_now)


def stream_clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream-clean")
    quotes = read_stream(spark, table_path(data_dir, "ticket_quotes"), QUOTE_SCHEMA)
    run_to_end(start_clean_quotes(quotes, f"{work}/table", f"{work}/checkpoint"))
    schema = T.StructType([QUOTE_SCHEMA[c] for c in ("id", *TRIPS.trip_columns)])
    return spark.read.schema(schema).parquet(f"{work}/table")


# ---- running value counts ------------------------------------------------------------------------

STREAM_COUNT_COLUMNS = ["origin", "destination", "vehicle_type", "vehicle_class", "fare"]


def start_value_counts(quotes: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    counts = long_values(quotes, STREAM_COUNT_COLUMNS).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("count"))
    return log_updates(counts, out, checkpoint, available_now)


def stream_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream-counts")
    quotes = read_stream(spark, table_path(data_dir, "ticket_quotes"), QUOTE_SCHEMA)
    run_to_end(start_value_counts(quotes, f"{work}/log", f"{work}/checkpoint"))
    return current_totals(spark, f"{work}/log", ["column_name", "value"], "count",
                          "column_name string, value string, count bigint")


# ---- daily band counts ---------------------------------------------------------------------------


def start_band_counts(quotes: DataFrame, splits: list[float], out: str, checkpoint: str,
                      available_now: bool = True):
    rows = valid_rows(quotes).select(
        F.to_date("insert_date").alias("scrape_day"), band_count(F.col(TRIPS.price), splits).alias(TRIPS.label))
    counts = rows.where(F.col(TRIPS.label).isNotNull()).groupBy("scrape_day", TRIPS.label).agg(
        F.count(F.lit(1)).alias("trips"))
    return log_updates(counts, out, checkpoint, available_now)


def stream_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    splits = nudge_repeated(fit_cuts(valid_trips(read_quotes(spark, data_dir)), TRIPS.price, TRIPS.price_bands),
                            TRIPS.nudge_step)
    work = new_work_dir(spark, "stream-bands")
    quotes = read_stream(spark, table_path(data_dir, "ticket_quotes"), QUOTE_SCHEMA)
    run_to_end(start_band_counts(quotes, splits, f"{work}/log", f"{work}/checkpoint"))
    return current_totals(spark, f"{work}/log", ["scrape_day", TRIPS.label], "trips",
                          "scrape_day date, label int, trips bigint")


# ---- scoring requests ----------------------------------------------------------------------------


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests as they arrive with a naive Bayes model fitted and saved once beforehand; the
    stream loads the saved model once and never refits it."""
    scorer = saved_request_scorer(spark, read_quotes(spark, data_dir))
    work = new_work_dir(spark, "stream-score")
    requests = read_stream(spark, table_path(data_dir, "quote_requests"), REQUEST_SCHEMA)
    run_to_end(append_to_table(score_requests(scorer, requests), f"{work}/table", f"{work}/checkpoint"))
    return spark.read.schema("request_id bigint, prediction int").parquet(f"{work}/table")


# ---- CSV ingestion -------------------------------------------------------------------------------

_BATCHES_SCHEMA = "batch_id bigint, attempt string"


def start_ingest(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Type delivered lines into ``<out>/quotes`` and ``<out>/quarantine``.

    ``<out>/headers`` remembers the header line of every file seen, for lines that arrive in later batches.
    A batch counts once its attempt stands in ``<out>/batches``, which is written last, so what a stopped
    attempt left behind is never read."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, attempt = batch.sparkSession, uuid.uuid4().hex
        batch = batch.persist()
        batch.where(F.col("line_no") == 1).write.mode("append").parquet(f"{out}/headers")
        headers = header_lines(spark.read.schema(CSV_LINES_SCHEMA).parquet(f"{out}/headers"))
        parsed = parse_lines(batch, headers).withColumn("attempt", F.lit(attempt)).persist()
        try:
            for name, rows in (("quotes", good_rows(parsed, "attempt")), ("quarantine", rejected_rows(parsed, "attempt"))):
                rows.write.mode("append").partitionBy("attempt").parquet(f"{out}/{name}")
            done = spark.createDataFrame([(batch_id, attempt)], _BATCHES_SCHEMA)
            done.coalesce(1).write.mode("append").parquet(f"{out}/batches")
        finally:
            parsed.unpersist()
            batch.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingested_tables(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """The good rows and the quarantine of a CSV ingestion stream: one finished attempt of each batch."""
    batches = spark.read.schema(_BATCHES_SCHEMA).parquet(f"{out}/batches")
    finished = batches.groupBy("batch_id").agg(F.min("attempt").alias("attempt")).select("attempt")

    def table(name: str, schema: T.StructType) -> DataFrame:
        stored = spark.read.schema(T.StructType([*schema.fields, T.StructField("attempt", T.StringType())]))
        return stored.parquet(f"{out}/{name}").join(finished, "attempt", "left_semi").drop("attempt")

    return table("quotes", GOOD_SCHEMA), table("quarantine", REJECT_SCHEMA)


def stream_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream-ingest")
    lines = read_stream(spark, table_path(data_dir, "quote_csv_lines"), CSV_LINES_SCHEMA)
    run_to_end(start_ingest(lines, f"{work}/table", f"{work}/checkpoint"))
    return ingested_tables(spark, f"{work}/table")[0]


# ---- result SQL (DuckDB, tables registered as views under their names) ------------------------
# Once every row has been read, each stream's table equals a batch query over the whole input.

STREAM_CLEAN_QUOTES_SQL = _cleaning.VALID_FLEXIBLE_FARES_SQL

STREAM_VALUE_COUNTS_SQL = "WITH long AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM ticket_quotes" for c in STREAM_COUNT_COLUMNS) + """)
SELECT column_name, value, count(*) AS count FROM long GROUP BY column_name, value"""

STREAM_BAND_COUNTS_SQL = f"""{_statistics._BANDED}, dated AS (
  SELECT CAST(q.insert_date AS DATE) AS scrape_day, b.label
  FROM banded b JOIN (SELECT DISTINCT id, insert_date FROM ticket_quotes) q ON q.id = b.id
)
SELECT scrape_day, label, count(*) AS trips FROM dated WHERE label IS NOT NULL GROUP BY scrape_day, label"""

STREAM_SCORE_REQUESTS_SQL = _price_models.SCORE_QUOTE_REQUESTS_SQL
