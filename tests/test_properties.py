"""Property tests: exact cut points and band counts against their definitions on generated inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from railbands.functions.bands import band_count, nudge_repeated
from railbands.operators.quantiles import exact_quantiles

values = st.lists(
    st.one_of(st.none(), st.just(float("nan")), st.sampled_from([1.0, 2.0, 2.5, 10.0]),
              st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)),
    min_size=0, max_size=60)


def _brute(vals, k):
    clean = sorted(v for v in vals if v is not None and v == v)
    n = len(clean)
    return [clean[(i * n + k - 1) // k - 1] for i in range(1, k)] if n else []


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vals=values, k=st.integers(min_value=2, max_value=15), ranges=st.integers(min_value=1, max_value=5))
def test_exact_cuts_match_definition(spark, vals, k, ranges):
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r.cut for r in exact_quantiles(df, "v", k, ranges=ranges).orderBy("cut_index").collect()]
    assert got == _brute(vals, k)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vals=values, cuts=st.lists(st.sampled_from([0.0, 1.0, 2.0, 2.5, 10.0]), min_size=1, max_size=6))
def test_band_count_matches_definition(spark, vals, cuts):
    cuts = sorted(cuts)
    splits = nudge_repeated(cuts, 0.0001)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v double")
    got = [r.b for r in df.select("i", band_count(F.col("v"), splits).alias("b")).orderBy("i").collect()]
    want = [None if v is None or v != v else sum(s <= v for s in splits) for v in vals]
    assert got == want
