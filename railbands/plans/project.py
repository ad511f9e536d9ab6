"""The whole project in one run: delivered CSV files to five trained and scored price models."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbands.models.evaluation import model_metrics
from railbands.plans.deliveries import ingest_quote_csv
from railbands.plans.modelling import TRAIN_SHARE, encoded_model_data, run_all_models
from railbands.plans.preparation import PreparationRun
from railbands.session import new_work_dir
from railbands.spec import TRIPS

ALL_TRIPS = replace(TRIPS, sample_fraction=1.0)


def price_project(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    """Prepare all valid trips of the delivered files under ``run_dir`` and compare the models trained on them.

    The stages are those of a preparation run, without its sampling: cleaned trips, value counts, encoded trips, price
    histogram and correlation.  The models train on the written encoded trips, and their metrics table is written to
    ``<run_dir>/metrics``.  Returns one row per model; a folder that already holds a run is refused."""
    quotes = ingest_quote_csv(spark, data_dir)
    run = PreparationRun(spark, quotes, run_dir, ALL_TRIPS)
    run.run()
    data = encoded_model_data(run.encoder(), run.read("encoded_sample"), ALL_TRIPS)
    rows = []
    for name, scored in run_all_models(spark, quotes, f"{run.run_dir}/metrics", data).items():
        trained = data.side(TRAIN_SHARE[name], True).agg(F.count("*").alias("n_train"))
        rows.append(model_metrics(scored, name).join(trained))  # one row each
    return reduce(DataFrame.unionByName, rows).select("model", "n_train", "n_test", "hits", "accuracy")


def run_price_project(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_project(spark, data_dir, new_work_dir(spark, "Result"))
