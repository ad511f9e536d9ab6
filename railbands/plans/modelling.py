"""Model jobs: encode the working set, split it by key, fit a classifier, score the test rows, store metrics.

Model rows are encoded rows whose label and five feature codes are all non-NULL.  The split is keyed
(``md5('<seed>:<id>')``), so repeated rows fall on the same side, the 25% test set is a subset of the 30%
one, and the result does not depend on partitioning.  The training rows are cached while a model is fitted
(the logistic models read them once per iteration) and released afterwards.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railbands.functions.keyed import keyed_uniform
from railbands.models.classifiers import CLASSIFIERS, naive_bayes, tree_partitions
from railbands.models.encoding import TripEncoder, fit_trip_encoder
from railbands.models.evaluation import model_metrics
from railbands.models.features import block_widths, fit_feature_vectors
from railbands.operators.relational import spread
from railbands.plans.cleaning import valid_trips
from railbands.session import ensure_checkpoint_dir, output_root
from railbands.sources.metrics import metrics_sink
from railbands.spec import TRIPS, TripSpec

log = logging.getLogger(__name__)

# Train share of each model's split.
TRAIN_SHARE = {
    "naive_bayes": TRIPS.linear_train_share,
    "decision_tree": TRIPS.tree_train_share,
    "logistic_regression": TRIPS.linear_train_share,
    "one_vs_rest": TRIPS.linear_train_share,
    "random_forest": TRIPS.tree_train_share,
}
MODEL_ORDER = list(CLASSIFIERS)
TREES = ("decision_tree", "random_forest")


@dataclass
class ModelData:
    """Fitted encoder and feature vectors with the model rows: ``(id, label, codes..., features, u)``."""

    encoder: TripEncoder
    vectors: PipelineModel
    rows: DataFrame
    spec: TripSpec = TRIPS

    def side(self, share: float, train: bool) -> DataFrame:
        u = F.col("u")
        return self.rows.where(u < F.lit(share) if train else u >= F.lit(share))


def model_rows(encoded: DataFrame, spec: TripSpec = TRIPS) -> DataFrame:
    cond = F.col(spec.label).isNotNull()
    for c in spec.feature_columns:
        cond = cond & F.col(c).isNotNull()
    return encoded.where(cond)


def prepare_model_data(quotes: DataFrame, spec: TripSpec = TRIPS) -> ModelData:
    """Fit dictionaries, cuts and one-hot widths on the whole working set (the preset's fit scope).

    The encoded rows, a few integers each, are stored once: split counts, training and scoring read them
    from there instead of encoding the quotes again."""
    ensure_checkpoint_dir(quotes.sparkSession)
    trips = spread(valid_trips(quotes, spec)).persist()
    try:
        encoder = fit_trip_encoder(trips, spec)
        return encoded_model_data(encoder, encoder.transform(trips), spec)
    finally:
        trips.unpersist()


def encoded_model_data(encoder: TripEncoder, encoded: DataFrame, spec: TripSpec = TRIPS) -> ModelData:
    """Model data from encoded trips; one-hot widths are fitted on all of them."""
    rows = model_rows(encoded, spec).select(
        spec.key, spec.label, *spec.feature_columns, keyed_uniform(F.col(spec.key), spec.split_seed).alias("u")).checkpoint()
    vectors = fit_feature_vectors(rows, spec.feature_columns)
    data = vectors.transform(rows).select(spec.key, spec.label, *spec.feature_columns, "features", "u")
    return ModelData(encoder, vectors, data, spec)


def log_split_shapes(data: ModelData, share: float) -> tuple[int, int]:
    """Print the train and test row and column counts as the job's progress output (one aggregate)."""
    counts = dict(data.rows.groupBy(F.col("u") < F.lit(share)).count().collect())
    train, test = counts.get(True, 0), counts.get(False, 0)
    print(f"train shape: ({train}, 2)  test shape: ({test}, 2)")
    return train, test


def training_rows(rows: DataFrame, most: int | None = None) -> DataFrame:
    """Cached training rows dealt over ``spark.sql.shuffle.partitions`` partitions, ``most`` at most, since the estimators
    parallelise over partitions.  The number never follows from the cores at hand, so a forest's random
    samples are the same on any cluster with the same setting."""
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(min(partitions, most or partitions)).persist()


def fit_model(data: ModelData, name: str, **params) -> PipelineModel:
    share = TRAIN_SHARE[name]
    n_train, _ = log_split_shapes(data, share)
    train = training_rows(data.side(share, True).select(data.spec.key, data.spec.label, "features"),
                          tree_partitions(n_train) if name in TREES else None)
    try:
        return CLASSIFIERS[name](train, **params)
    finally:
        train.unpersist()


def fit_models(data: ModelData, names: Sequence[str]) -> dict[str, PipelineModel]:
    """Fit the models ``names`` side by side, started in this order.

    Every one runs many short jobs one after another, which leave cores idle that the others can use."""
    fit = inheritable_thread_target(data.rows.sparkSession)(lambda name: fit_model(data, name))
    with ThreadPoolExecutor(len(names)) as pool:
        return dict(zip(names, pool.map(fit, names), strict=True))


def score(model: PipelineModel, data: ModelData, name: str, extra: tuple[str, ...] = ()) -> DataFrame:
    test = data.side(TRAIN_SHARE[name], False)
    return model.transform(test).select(data.spec.key, data.spec.label, "prediction", *extra)


def metrics_path(spark: SparkSession) -> str:
    return f"{output_root(spark)}/metrics"


def evaluate(model: PipelineModel, data: ModelData, name: str, metrics_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Score the model's test rows, store its metrics (replacing its earlier result) and return the rows.

    The scored rows are stored too, since they feed both the metrics and the caller."""
    scored = score(model, data, name, extra).checkpoint()
    metrics_sink(model_metrics(scored, name), metrics_dir)
    return scored


def run_model_job(spark: SparkSession, quotes: DataFrame, name: str, metrics_dir: str | None = None,
                  data: ModelData | None = None) -> DataFrame:
    """Fit model ``name`` and return its scored test rows ``(id, label, prediction)``; its metrics are stored."""
    data = data or prepare_model_data(quotes)
    return evaluate(fit_model(data, name), data, name, metrics_dir or metrics_path(spark))


def run_all_models(spark: SparkSession, quotes: DataFrame, metrics_dir: str | None = None,
                   data: ModelData | None = None) -> dict[str, DataFrame]:
    """Train the five models on one encoding and score them in order; the scored test rows of each."""
    data = data or prepare_model_data(quotes)
    models = fit_models(data, MODEL_ORDER)
    return {name: evaluate(model, data, name, metrics_dir or metrics_path(spark)) for name, model in models.items()}


def compare_models(spark: SparkSession, quotes: DataFrame, metrics_dir: str | None = None) -> DataFrame:
    """One metrics row per model of one run of all models."""
    rows = [model_metrics(scored, name) for name, scored in run_all_models(spark, quotes, metrics_dir).items()]
    return reduce(DataFrame.unionByName, rows).select("model", "n_test", "hits", "accuracy")


# ---- inspection of fitted models -------------------------------------------------------------------


def slot_names(data: ModelData) -> list[str]:
    """``block=value`` for every feature slot, in slot order."""
    names = []
    spec = data.spec
    for col, width in zip(spec.feature_columns, block_widths(data.vectors)):
        if col == spec.bucket_column:
            names += [f"{col}={v}" for v in range(width)]
        else:
            raw = col[: -len("_id")]
            labels = data.encoder.labels[raw]
            names += [f"{raw}={labels[v]}" for v in range(width)]
    return names


def logistic_weights(spark: SparkSession, model: PipelineModel, data: ModelData, labels: list[int]) -> DataFrame:
    """``(label, slot, feature, weight)``: every training label's coefficients on the original feature
    scale, slot -1 being the intercept.  ``labels`` are the training labels in ascending order."""
    lr = model.stages[0]
    names = slot_names(data)
    matrix = lr.coefficientMatrix.toArray()
    intercepts = lr.interceptVector.toArray()
    rows = []
    for k, label in enumerate(labels):
        rows.append((label, -1, "intercept", float(intercepts[k])))
        for j, name in enumerate(names):
            rows.append((label, j, name, float(matrix[k][j])))
    return spark.createDataFrame(rows, "label int, slot int, feature string, weight double")


def probability_array(scored: DataFrame, col: str = "probability") -> DataFrame:
    return scored.withColumn(col, vector_to_array(F.col(col)))


SPLIT_SHAPE_SCHEMA = T.StructType([
    T.StructField("split", T.StringType()),
    T.StructField("side", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("n_cols", T.IntegerType()),
])


def split_shape_table(data: ModelData) -> DataFrame:
    """Row and column counts of both splits' sides in one aggregate."""
    u = F.col("u")
    agg = data.rows.agg(
        F.count_if(u < F.lit(TRIPS.linear_train_share)).alias("a"),
        F.count_if(u >= F.lit(TRIPS.linear_train_share)).alias("b"),
        F.count_if(u < F.lit(TRIPS.tree_train_share)).alias("c"),
        F.count_if(u >= F.lit(TRIPS.tree_train_share)).alias("d"))
    cells = F.array(*[
        F.struct(F.lit(split).alias("split"), F.lit(side).alias("side"), F.col(c).cast("long").alias("n_rows"),
                 F.lit(2).alias("n_cols"))
        for split, side, c in [("75/25", "train", "a"), ("75/25", "test", "b"),
                               ("70/30", "train", "c"), ("70/30", "test", "d")]])
    return agg.select(F.inline(cells))


def bayes_model(data: ModelData, train_share: float | None) -> PipelineModel:
    train = data.rows if train_share is None else data.side(train_share, True)
    train = training_rows(train.select(data.spec.label, "features"))
    try:
        return naive_bayes(train)
    finally:
        train.unpersist()
