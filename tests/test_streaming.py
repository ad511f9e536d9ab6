"""Streams stopped and restarted on the same checkpoint give exactly the batch results."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from railbands.plans.cleaning import valid_trips
from railbands.plans.price_models import saved_request_scorer, score_requests
from railbands.plans.statistics import price_splits
from railbands.sources.tables import QUOTE_SCHEMA, REQUEST_SCHEMA, read_quotes, read_table
from railbands.streaming import jobs


def _split_into_files(df, folder: Path, parts: int) -> list[Path]:
    """Write ``df`` as ``parts`` Parquet files (split of the real table, for the test) and return them."""
    staging = folder / "staging"
    df.repartition(parts).write.parquet(str(staging))
    return sorted(staging.glob("part-*.parquet"))


def _feed(files, source: Path):
    """Copy files into the stream's source folder in order, with names that sort in that order."""
    source.mkdir(exist_ok=True)
    start = len(list(source.iterdir()))
    for i, f in enumerate(files):
        target = source / f"{start + i:05d}-{f.name}"
        shutil.copy(f, target)
        stamp = 1_700_000_000 + start + i   # file sources take files in modification-time order
        os.utime(target, (stamp, stamp))


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_clean_stream_restarts_exactly_once(spark, small_dir):
    work = Path(tempfile.mkdtemp(prefix="stream-clean-"))
    quotes = read_quotes(spark, small_dir)
    files = _split_into_files(quotes, work, 4)
    source = work / "source"
    for batch in (files[:2], files[2:]):
        _feed(batch, source)
        stream = jobs.read_stream(spark, str(source), QUOTE_SCHEMA, files_per_batch=1)
        jobs.run_to_end(jobs.start_clean_quotes(stream, str(work / "out"), str(work / "ckpt")))
    got = spark.read.parquet(str(work / "out"))
    assert _rows(got.select(*valid_trips(quotes).columns)) == _rows(valid_trips(quotes))


def test_scoring_stream_restarts_exactly_once(spark, small_dir):
    work = Path(tempfile.mkdtemp(prefix="stream-score-"))
    requests = read_table(spark, small_dir, "quote_requests")
    scorer = saved_request_scorer(spark, read_quotes(spark, small_dir))
    files = _split_into_files(requests, work, 3)
    for batch in (files[:1], files[1:]):
        _feed(batch, work / "source")
        stream = jobs.read_stream(spark, str(work / "source"), REQUEST_SCHEMA, files_per_batch=1)
        jobs.run_to_end(jobs.append_to_table(score_requests(scorer, stream), str(work / "out"), str(work / "ckpt")))
    assert _rows(spark.read.parquet(str(work / "out"))) == _rows(score_requests(scorer, requests))


def test_value_count_stream_does_not_double_count(spark, small_dir):
    work = Path(tempfile.mkdtemp(prefix="stream-counts-"))
    quotes = read_quotes(spark, small_dir)
    files = _split_into_files(quotes, work, 3)
    source = work / "source"
    for batch in (files[:1], files[1:]):
        _feed(batch, source)
        stream = jobs.read_stream(spark, str(source), QUOTE_SCHEMA, files_per_batch=1)
        jobs.run_to_end(jobs.start_value_counts(stream, str(work / "log"), str(work / "ckpt")))
    got = {(r.column_name, r.value): r["count"] for r in jobs.current_totals(
        spark, str(work / "log"), ["column_name", "value"], "count",
        "column_name string, value string, count bigint").collect()}
    want = Counter()
    for r in quotes.select(*jobs.STREAM_COUNT_COLUMNS).collect():
        for c in jobs.STREAM_COUNT_COLUMNS:
            want[(c, r[c])] += 1
    assert got == dict(want)


def test_band_count_stream_counts_late_rows_in_their_day(spark, small_dir):
    work = Path(tempfile.mkdtemp(prefix="stream-bands-"))
    quotes = read_quotes(spark, small_dir)
    splits = price_splits(valid_trips(quotes))
    late_last = quotes.orderBy(F.col("insert_date").desc())
    files = _split_into_files(late_last, work, 3)
    source = work / "source"
    for batch in (files[:2], files[2:]):
        _feed(batch, source)
        stream = jobs.read_stream(spark, str(source), QUOTE_SCHEMA, files_per_batch=1)
        jobs.run_to_end(jobs.start_band_counts(stream, splits, str(work / "log"), str(work / "ckpt")))
    got = {(r.scrape_day, r.label): r.trips for r in jobs.current_totals(
        spark, str(work / "log"), ["scrape_day", "label"], "trips",
        "scrape_day date, label int, trips bigint").collect()}
    from railbands.functions.bands import band_count
    from railbands.plans.cleaning import valid_rows
    batch = (valid_rows(quotes).select(F.to_date("insert_date").alias("d"),
                                       band_count(F.col("price"), splits).alias("b"))
             .where("b IS NOT NULL").groupBy("d", "b").count().collect())
    assert got == {(r.d, r.b): r["count"] for r in batch}
