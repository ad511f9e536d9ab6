"""Route summary, price changes and request mix, checked against the queries they build on."""

from collections import Counter, defaultdict

import pytest

from railbands.plans import cleaning, price_models, statistics
from railbands.sources.csv_io import csv_scan, csv_sink
from railbands.sources.tables import read_table


def test_route_band_summary(spark, small_dir):
    label = {r.price: r.label for r in statistics.price_bands(spark, small_dir).collect()}
    routes = defaultdict(list)
    for r in cleaning.valid_flexible_fares(spark, small_dir).collect():
        if label.get(r.price) is not None:
            routes[r.origin, r.destination].append(r.price)
    want = {(*k, len(p), min(p), max(p), label[min(p)], label[max(p)], len({label[x] for x in p})) for k, p in routes.items()}
    assert {tuple(r) for r in statistics.route_band_summary(spark, small_dir).collect()} == want


def test_request_band_mix(spark, small_dir):
    day = {r.request_id: r.requested_at.date() for r in read_table(spark, small_dir, "quote_requests").collect()}
    want = Counter((day[r.request_id], int(r.prediction)) for r in price_models.score_quote_requests(spark, small_dir).collect()
                   if r.prediction is not None)
    assert {(r.request_day, r.prediction): r.requests for r in price_models.request_band_mix(spark, small_dir).collect()} == want


def test_csv_is_read_by_header_and_keeps_line_breaks(spark, tmp_path):
    df = spark.createDataFrame([("PARIS", "ROME\nTERMINI", 2), ("LYON", "NICE", 1)], "destination string, origin string, n int")
    csv_sink(df.orderBy("n"), f"{tmp_path}/trips", single_file=True)
    back = csv_scan(spark, f"{tmp_path}/trips", "origin string, destination string, n int")
    assert [tuple(r) for r in back.collect()] == [("NICE", "LYON", 1), ("ROME\nTERMINI", "PARIS", 2)]
    with pytest.raises(ValueError, match="lacks columns"):
        csv_scan(spark, f"{tmp_path}/trips", "price double")
