"""Encoding with dictionaries of any size, saved encoders, correlations and cheap cuts."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from railbands.models.encoding import add_ids, category_dictionaries
from railbands.plans import cleaning, price_models, statistics


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_ids_by_either_join(spark, broadcast_bytes):
    rows = [("a", "x"), ("a", None), ("b", "y"), (None, "y"), ("a", "y"), (" a", "x")]
    df = spark.createDataFrame(rows, "p string, q string")
    words = category_dictionaries(df.limit(5), ["p", "q"]).checkpoint()
    got = add_ids(df, words, ["p", "q"], broadcast_bytes).collect()
    p, q = {"a": 0, "b": 1}, {"y": 0, "x": 1}
    assert sorted(map(tuple, got), key=str) == sorted(((a, b, p.get(a), q.get(b)) for a, b in rows), key=str)


def test_price_range_of_routes(spark, small_dir):
    routes = defaultdict(list)
    for r in cleaning.valid_flexible_fares(spark, small_dir).collect():
        routes[r.origin, r.destination].append(r.price)
    got = {(r.origin, r.destination): r for r in statistics.route_price_range(spark, small_dir).collect()}
    assert got.keys() == routes.keys()
    for route, prices in routes.items():
        known = [p for p in prices if p == p]
        assert got[route].trips == len(prices)
        if len(known) == len(prices):
            assert (got[route].min_price, got[route].max_price) == (min(known), max(known))
            assert got[route].avg_price == pytest.approx(sum(known) / len(known))


@pytest.mark.parametrize(("query", "column", "parts"), [(statistics.approx_price_cuts, "price", 15),
                                                        (statistics.approx_duration_cuts, "duration", 10)])
def test_cheap_cuts_have_nearly_the_right_rank(spark, mid_dir, query, column, parts):
    values = sorted(v for (v,) in cleaning.valid_flexible_fares(spark, mid_dir).select(column).collect()
                    if v is not None and v == v)
    cuts = query(spark, mid_dir).collect()
    assert sorted(r.cut_index for r in cuts) == list(range(1, parts))
    for r in cuts:
        rank, slack = r.cut_index * len(values) / parts, 0.001 * len(values) + 1
        assert bisect_left(values, r.cut) - slack <= rank <= bisect_right(values, r.cut) + slack


def test_decoded_labels_follow_the_label_index(spark, small_dir):
    index = {int(r.indexed_label): r.label for r in price_models.label_frequency_index(spark, small_dir).collect()}
    rows = price_models.decode_predicted_labels(spark, small_dir).collect()
    assert rows and all(r.prediction == index[int(r.indexed_prediction)] for r in rows)
