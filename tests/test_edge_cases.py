"""Small inline inputs for each semantic decision: cleaning, keyed sampling, profiles, cuts, bands,
encoders, histograms, correlation, casts, label handling, empty inputs and CSV round trips."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from railbands.functions.bands import band_count, drop_repeated, nudge_repeated
from railbands.functions.keyed import keyed_hash
from railbands.functions.parsing import parse_wallclock, truncate_to_int
from railbands.models.classifiers import decision_tree, naive_bayes
from railbands.models.encoding import category_dictionaries, fit_cuts
from railbands.models.features import fit_feature_vectors
from railbands.operators.correlation import correlation_matrix
from railbands.operators.histogram import histogram
from railbands.operators.profiling import value_counts
from railbands.plans.cleaning import valid_rows
from railbands.sources.csv_io import csv_scan, csv_sink

QUOTE_DDL = "id bigint, vehicle_class string, price double, fare string"


def test_cleaning_keeps_negative_and_nan_prices(spark):
    rows = [(1, "First", None, "Flexible"), (2, "First", 0.0, "Flexible"), (3, "First", -5.0, "Flexible"),
            (4, "First", float("nan"), "Flexible"), (5, "First", 10.0, "Flexible"), (6, None, 7.0, "Flexible")]
    kept = valid_rows(spark.createDataFrame(rows, QUOTE_DDL)).select("id").collect()
    assert sorted(r.id for r in kept) == [3, 4, 5]


def test_cleaning_matches_fare_exactly(spark):
    rows = [(1, "First", 5.0, "Flexible"), (2, "First", 5.0, "flexible"), (3, "First", 5.0, "Promo"),
            (4, "First", 5.0, None), (5, "First", 5.0, " Flexible")]
    kept = valid_rows(spark.createDataFrame(rows, QUOTE_DDL)).select("id").collect()
    assert [r.id for r in kept] == [1]


def test_keyed_hash_known_value(spark):
    assert spark.range(1).select(keyed_hash(F.lit(42), 1).alias("h")).first().h == 2707051513


def test_value_counts_numbering(spark):
    df = spark.createDataFrame([("b",), ("b",), ("a",), (None,)], "x string")
    rows = value_counts(df).orderBy("id").collect()
    assert [(r.id, r.value, r["count"]) for r in rows] == [(0, "b", 2), (1, "a", 1), (2, None, 1)]


def test_exact_deciles_of_one_to_hundred(spark):
    df = spark.range(1, 101).select(F.col("id").cast("double").alias("v"))
    assert fit_cuts(df, "v", 10) == [10.0, 20.0, 30.0, 40.0, 50.0, 60.0, 70.0, 80.0, 90.0]


def test_cuts_of_empty_input(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "v double")
    assert fit_cuts(df, "v", 15) == []


def test_bands_are_lower_closed(spark):
    df = spark.createDataFrame([(0.5,), (1.0,), (2.0,), (None,), (float("nan"),)], "v double")
    got = [r.b for r in df.select(band_count(F.col("v"), [1.0, 2.0]).alias("b")).collect()]
    assert got == [0, 1, 2, None, None]


def test_repeated_cuts_nudge_and_drop(spark):
    assert nudge_repeated([1.0, 1.0, 1.0, 2.0], 0.0001) == [1.0, 1.0001, 1.0002, 2.0]
    assert [c for c, k in drop_repeated([1.0, 1.0, 1.0, 2.0]) if k] == [1.0, 2.0]
    df = spark.createDataFrame([(0.5,), (1.0,), (1.5,), (2.0,)], "v double")
    nudged = [r.b for r in df.select(band_count(F.col("v"), nudge_repeated([1.0, 1.0, 1.0, 2.0], 0.0001))
                                     .alias("b")).collect()]
    dropped = [r.b for r in df.select(band_count(F.col("v"), [1.0, 2.0]).alias("b")).collect()]
    assert nudged == [0, 1, 3, 4] and dropped == [0, 1, 1, 2]


def test_dictionary_ties_by_code_point(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), ("B",)], "x string")
    rows = category_dictionaries(df, ["x"]).orderBy("id").collect()
    assert [r.value for r in rows] == ["c", "B", "a", "b"]


def test_one_hot_width_and_unseen_codes(spark):
    train = spark.createDataFrame([(0,), (1,), (3,)], "c int")
    model = fit_feature_vectors(train, ["c"])
    new = spark.createDataFrame([(0,), (3,), (7,), (None,)], "c int")
    arrays = [r.a for r in model.transform(new).select(vector_to_array("features").alias("a")).collect()]
    assert all(len(a) == 3 for a in arrays)
    assert arrays[0] == [1.0, 0.0, 0.0] and arrays[1] == arrays[2] == arrays[3] == [0.0, 0.0, 0.0]


def test_histogram_edges(spark):
    two = spark.createDataFrame([(0.0,), (10.0,)], "v double")
    rows = histogram(two, "v", 50).orderBy("bin").collect()
    assert len(rows) == 50 and rows[0]["count"] == 1 and rows[-1]["count"] == 1
    same = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = histogram(same, "v", 2).orderBy("bin").collect()
    assert [(r.bin_lo, r.bin_hi, r["count"]) for r in rows] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]
    assert histogram(spark.createDataFrame([(None,)], "v double"), "v", 50).count() == 0


def test_correlation_of_constant_column(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 5)], "a int, b int")
    cells = {(r.col_a, r.col_b): r.corr for r in correlation_matrix(df, ["a", "b"]).collect()}
    assert cells[("a", "a")] == 1.0 and cells[("b", "b")] == 1.0
    assert cells[("a", "b")] is None and cells[("b", "a")] is None


def test_casts_never_fail(spark):
    df = spark.createDataFrame([("nope", 2.9), ("2026-02-30 10:00:00", -1.0), ("2026-03-01", float("nan")),
                                ("2026-03-01 10:20:30", 1e12)], "t string, d double")
    rows = df.select(parse_wallclock(F.col("t")).alias("t"), truncate_to_int(F.col("d")).alias("d")).collect()
    assert [r.t for r in rows][:3] == [None, None, None] and rows[3].t.hour == 10
    assert [r.d for r in rows] == [2, -1, None, None]


def _separable(spark, labels):
    rows = []
    for i, label in enumerate(labels):
        rows.append((i, label, label))
    df = spark.createDataFrame(rows, "id long, label int, code int")
    vectors = fit_feature_vectors(df, ["code"])
    return vectors.transform(df)


def test_bayes_predicts_original_labels_with_gaps(spark):
    data = _separable(spark, [0, 0, 2, 5, 9])
    got = [r.prediction for r in naive_bayes(data).transform(data).orderBy("id").collect()]
    assert got[:4] == [0, 0, 2, 5]


def test_tree_predicts_original_labels(spark):
    data = _separable(spark, [7, 7, 7, 2, 2, 10, 11])
    got = [r.prediction for r in decision_tree(data).transform(data).orderBy("id").collect()]
    assert got[:6] == [7, 7, 7, 2, 2, 10]


def test_csv_round_trip_and_existing_path(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "t")
    df = spark.createDataFrame([(1, "", 1.5), (2, " a ", float("nan"))], "id long, s string, d double")
    csv_sink(df, out)
    back = {r.id: (r.s, r.d) for r in csv_scan(spark, out, "id long, s string, d double").collect()}
    assert back[1][0] is None and back[2][0] == "a" and math.isnan(back[2][1])
    with pytest.raises(Exception):
        csv_sink(df, out)
    csv_sink(df, out, mode="overwrite")


def test_sql_view_matches_expression_rule(spark, small_dir):
    from railbands.operators.relational import sql_view
    from railbands.plans.cleaning import VALID_ROWS_SPARK_SQL
    from railbands.sources.tables import read_quotes

    quotes = read_quotes(spark, small_dir)
    by_sql = sql_view(spark, VALID_ROWS_SPARK_SQL, quotes=quotes)
    assert sorted(map(tuple, by_sql.collect()), key=repr) == sorted(map(tuple, valid_rows(quotes).collect()), key=repr)


def test_flatten_struct(spark):
    from railbands.operators.relational import flatten_struct

    df = spark.createDataFrame([((1, "a"), 7)], "s struct<_1:int,_2:string>, n int")
    out = flatten_struct(df, "s", {"_2": "id"})
    assert out.columns == ["n", "_1", "id"] and out.first().id == "a"
