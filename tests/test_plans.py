"""Physical plans: filters reach the Parquet scan, scans read only the needed columns, batch queries
run no Python per row, and the all-column profile scans its input once."""

from __future__ import annotations

import pytest

from railbands.operators.profiling import value_counts
from railbands.plans import cleaning, statistics
from railbands.sources.tables import read_quotes


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_valid_trips_filters_are_pushed_down(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = plan_of(cleaning.valid_flexible_fares(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan[plan.index("PushedFilters"):].split("]")[0]
    for needle in ("IsNotNull(vehicle_class)", "IsNotNull(price)", "IsNotNull(fare)",
                   "EqualTo(fare,Flexible)", "Not(EqualTo(price,0.0))"):
        assert needle in pushed


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_of(statistics.price_range(spark, small_dir))
    schema = plan[plan.index("ReadSchema"):].split(">")[0]
    assert "price" in schema and "meta" not in schema and "origin" not in schema


@pytest.mark.parametrize("query", [
    statistics.price_band_summary, statistics.route_band_cuts, statistics.column_value_counts,
    cleaning.number_trips,
])
def test_batch_plans_run_no_python_per_row(spark, small_dir, query):
    plan = plan_of(query(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_profile_scans_once(spark, small_dir):
    counts = value_counts(read_quotes(spark, small_dir), numbered=False)
    assert plan_of(counts).count("FileScan parquet") == 1
