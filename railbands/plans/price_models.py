"""Price-band model queries: the five model jobs, their comparison, scoring, inspection and export.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; jobs that store metrics write them to
the metrics table under the session's output folder.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbands.functions.bands import band_count_sql
from railbands.functions.keyed import keyed_uniform
from railbands.models.classifiers import decision_tree, logistic_regression, naive_bayes, training_labels, tree_partitions
from railbands.models.encoding import fit_trip_encoder
from railbands.models.evaluation import confusion_counts as confusion_table
from railbands.models.evaluation import hit_miss_counts as hit_miss_table
from railbands.models.evaluation import per_label_recall
from railbands.models.features import fit_feature_vectors, vector_slots
from railbands.plans import cleaning as _cleaning
from railbands.plans import encoding as _encoding
from railbands.plans.cleaning import valid_trips
from railbands.plans.modelling import (
    TRAIN_SHARE,
    bayes_model,
    compare_models,
    logistic_weights,
    model_rows,
    prepare_model_data,
    probability_array,
    run_model_job,
    split_shape_table,
    training_rows,
)
from railbands.session import new_work_dir
from railbands.sources.metrics import predictions_sink
from railbands.sources.models import load_model, save_model
from railbands.sources.tables import read_quotes, read_table
from railbands.spec import TRIPS

log = logging.getLogger(__name__)


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_quotes(spark, data_dir)


def bayes_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_model_job(spark, _quotes(spark, data_dir), "naive_bayes")


def tree_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_model_job(spark, _quotes(spark, data_dir), "decision_tree")


def logistic_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_model_job(spark, _quotes(spark, data_dir), "logistic_regression")


def one_vs_rest_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_model_job(spark, _quotes(spark, data_dir), "one_vs_rest")


def forest_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_model_job(spark, _quotes(spark, data_dir), "random_forest")


def compare_price_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_models(spark, _quotes(spark, data_dir))


def split_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_shape_table(prepare_model_data(_quotes(spark, data_dir)))


def trip_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    data = prepare_model_data(_quotes(spark, data_dir))
    return vector_slots(data.rows.select(TRIPS.key, TRIPS.label, "features"))


def _bayes_scored(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    data = prepare_model_data(_quotes(spark, data_dir))
    model = bayes_model(data, TRAIN_SHARE["naive_bayes"])
    test = data.side(TRAIN_SHARE["naive_bayes"], False)
    return model.transform(test).select(TRIPS.key, TRIPS.label, "prediction", *extra)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion_table(_bayes_scored(spark, data_dir))


def per_band_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_label_recall(_bayes_scored(spark, data_dir))


def misclassified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _bayes_scored(spark, data_dir)
    return scored.where(F.col(TRIPS.label) != F.col("prediction"))


def hit_miss_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hit_miss_table(_bayes_scored(spark, data_dir))


def export_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes test predictions with class probabilities, written as CSV (probabilities as JSON)."""
    scored = probability_array(_bayes_scored(spark, data_dir, ("probability",)))
    out = new_work_dir(spark, "predictions")
    predictions_sink(scored, out)
    log.info("predictions written to %s", out)
    return scored


def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the whole fitted scoring pipeline (encoder, vectors, model), load it in a new session and
    score the 75/25 test rows with the loaded copy."""
    quotes = _quotes(spark, data_dir)
    data = prepare_model_data(quotes)
    model = bayes_model(data, TRAIN_SHARE["naive_bayes"])
    pipeline = PipelineModel(stages=[data.encoder.stages(), data.vectors, model])
    path = new_work_dir(spark, "bayes-model")
    save_model(pipeline, path)
    other = spark.newSession()
    loaded = load_model(path, other)
    trips = valid_trips(read_quotes(other, data_dir))
    scored = loaded.transform(trips)
    scored = model_rows(scored).where(
        keyed_uniform(F.col(TRIPS.key), TRIPS.split_seed) >= F.lit(TRAIN_SHARE["naive_bayes"]))
    return scored.select(TRIPS.key, TRIPS.label, "prediction")


def request_scorer(model: PipelineModel, encoder, vectors: PipelineModel) -> PipelineModel:
    """One pipeline that scores requested trips: dictionaries and duration cuts, feature vectors,
    naive Bayes, and a last step that gives NULL when a category is NULL or unknown to the dictionaries."""
    s = TRIPS
    cats = list(s.categorical)
    indexer = encoder.stages().stages[0]
    ids = ", ".join(f"CASE WHEN `_{c}_index` < {len(encoder.labels[c])} THEN CAST(`_{c}_index` AS INT) "
                    f"END AS `{c}_id`" for c in cats)
    bucket = f"{band_count_sql(s.duration, encoder.duration_splits)} AS `{s.bucket_column}`"
    codes = SQLTransformer(statement=f"SELECT *, {ids}, {bucket} FROM __THIS__")
    known = " AND ".join(f"`{c}` IS NOT NULL" for c in s.id_columns)
    guard = SQLTransformer(statement=f"SELECT *, CASE WHEN {known} THEN prediction END AS request_prediction "
                                     f"FROM __THIS__")
    return PipelineModel(stages=[indexer, codes, vectors, model, guard])


def fit_request_scorer(quotes: DataFrame) -> PipelineModel:
    """Naive Bayes fitted on all model rows, wrapped with its encoder and vectors for new trips."""
    data = prepare_model_data(quotes)
    return request_scorer(bayes_model(data, None), data.encoder, data.vectors)


def score_requests(scorer: PipelineModel, requests: DataFrame) -> DataFrame:
    """``(request_id, prediction)`` for every request."""
    return scorer.transform(requests).select("request_id", F.col("request_prediction").alias("prediction"))


def saved_request_scorer(spark: SparkSession, quotes: DataFrame, path: str | None = None) -> PipelineModel:
    """Load the request scorer saved at ``path``; without one, fit it on ``quotes``, save it to a fresh
    folder and load it back, so scoring always runs a saved model."""
    if path is None:
        path = new_work_dir(spark, "request-scorer")
        save_model(fit_request_scorer(quotes), path)
    return load_model(path)


def request_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many requests of each day ask for a trip of each predicted price band."""
    days = read_table(spark, data_dir, "quote_requests").select("request_id", F.to_date("requested_at").alias("request_day"))
    return (score_quote_requests(spark, data_dir).where("prediction is not null").join(days, "request_id")
            .groupBy("request_day", F.col("prediction").cast("int").alias("prediction")).agg(F.count(F.lit(1)).alias("requests")))


def score_quote_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    scorer = saved_request_scorer(spark, _quotes(spark, data_dir))
    return score_requests(scorer, read_table(spark, data_dir, "quote_requests"))


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    data = prepare_model_data(_quotes(spark, data_dir))
    train = training_rows(data.side(TRAIN_SHARE["logistic_regression"], True).select(TRIPS.label, "features"))
    try:
        labels = training_labels(train)
        model = logistic_regression(train)
    finally:
        train.unpersist()
    return logistic_weights(spark, model, data, labels)


def _tree_train(spark: SparkSession, data_dir: str):
    data = prepare_model_data(_quotes(spark, data_dir))
    return data, data.side(TRAIN_SHARE["decision_tree"], True)


def label_frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trees' label index: labels ranked by training frequency, ties compared as text."""
    _, train = _tree_train(spark, data_dir)
    indexer = StringIndexer(inputCol=TRIPS.label, outputCol="indexed_label").fit(train)
    index = spark.createDataFrame([(int(v), float(i)) for i, v in enumerate(indexer.labels)],
                                  "label int, indexed_label double")
    counts = train.groupBy(TRIPS.label).agg(F.count(F.lit(1)).alias("count"))
    return counts.join(index, TRIPS.label).select(TRIPS.label, "count", "indexed_label")


def categorical_slot_map(spark: SparkSession, data_dir: str) -> DataFrame:
    _, train = _tree_train(spark, data_dir)
    indexer = VectorIndexer(inputCol="features", outputCol="indexed", maxCategories=4).fit(train)
    rows = [(int(slot), float(value), int(cat))
            for slot, mapping in indexer.categoryMaps.items() for value, cat in mapping.items()]
    return spark.createDataFrame(rows, "slot int, value double, category int")


def decode_predicted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    data, train = _tree_train(spark, data_dir)
    cached = training_rows(train.select(TRIPS.label, "features"), tree_partitions(train.count()))
    try:
        model = decision_tree(cached)
    finally:
        cached.unpersist()
    test = data.side(TRAIN_SHARE["decision_tree"], False)
    return model.transform(test).select(TRIPS.key, TRIPS.label, "indexed_prediction", "prediction")


def bayes_fit_on_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes whose dictionaries, cuts and widths are fitted on the training rows only."""
    s = TRIPS
    trips = valid_trips(_quotes(spark, data_dir))
    u = keyed_uniform(F.col(s.key), s.split_seed)
    train_trips = trips.where(u < F.lit(s.linear_train_share)).persist()
    test_trips = trips.where(u >= F.lit(s.linear_train_share))
    try:
        encoder = fit_trip_encoder(train_trips)
        train_rows = model_rows(encoder.transform(train_trips))
        vectors = fit_feature_vectors(train_rows, s.feature_columns)
        train = training_rows(vectors.transform(train_rows).select(s.label, "features"))
        model = naive_bayes(train)
        train.unpersist()
    finally:
        train_trips.unpersist()
    test = encoder.transform(test_trips)
    present = F.col(s.label).isNotNull() & F.col(s.bucket_column).isNotNull()
    for c in s.categorical:
        present = present & F.col(c).isNotNull()
    scored = model.transform(vectors.transform(test.where(present)))
    return scored.select(s.key, s.label, "prediction")


# ---- result SQL (DuckDB, tables registered as views under their names) ------------------------
# Naive Bayes has a closed form: with C training labels and D slots, a label's score is
# log((n_c + 1) / (n + C)) plus, for every set slot j, log((m_cj + 1) / (M_c + D)); the highest score wins,
# ties to the smaller label.

_IDS = [f"{c}_id" for c in TRIPS.categorical] + [TRIPS.bucket_column]


def _slots_sql(alias: str) -> str:
    terms, offset = [], "0"
    for i, c in enumerate(_IDS):
        terms.append(f"CASE WHEN {alias}.{c} < w.w{i} THEN {offset} + {alias}.{c} END")
        offset = f"{offset} + w.w{i}"
    return f"CAST(list_filter([{', '.join(terms)}], lambda x: x IS NOT NULL) AS INTEGER[])"


_MODEL_ROWS = f"""{_encoding.ENCODED_CTE}, model AS MATERIALIZED (
  SELECT id, label, {', '.join(_IDS)}, {_cleaning.keyed_uniform_sql(7)} AS u, row_number() OVER () AS rid
  FROM encoded WHERE label IS NOT NULL AND {' AND '.join(f'{c} IS NOT NULL' for c in _IDS)}
), w AS MATERIALIZED (
  SELECT {', '.join(f'max({c}) AS w{i}' for i, c in enumerate(_IDS))} FROM model
), vectors AS MATERIALIZED (
  SELECT m.*, {_slots_sql('m')} AS slots, CAST({' + '.join(f'w.w{i}' for i in range(len(_IDS)))} AS INTEGER) AS size
  FROM model m CROSS JOIN w
)"""


def _bayes_sql(train: str, test: str) -> str:
    """CTE chain ending in ``predicted(rid, id, label, prediction)`` for the test rows."""
    return f"""{_MODEL_ROWS}, train AS (SELECT * FROM vectors WHERE {train}),
test AS ({test}),
tot AS (SELECT count(*) AS n, count(DISTINCT label) AS c, (SELECT max(size) FROM vectors) AS d FROM train),
classes AS (SELECT label, count(*) AS n_c FROM train GROUP BY label),
slot_counts AS (
  SELECT label, slot, count(*) AS m FROM (SELECT label, unnest(slots) AS slot FROM train) GROUP BY label, slot
),
mass AS (
  SELECT c.label, coalesce(sum(sc.m), 0) AS m_c FROM classes c LEFT JOIN slot_counts sc ON sc.label = c.label
  GROUP BY c.label
),
test_slots AS (SELECT rid, unnest(slots) AS slot FROM test),
lik AS (
  SELECT ts.rid, c.label AS cls, sum(ln((coalesce(sc.m, 0) + 1.0) / (ms.m_c + tot.d))) AS ll
  FROM test_slots ts CROSS JOIN classes c CROSS JOIN tot JOIN mass ms ON ms.label = c.label
  LEFT JOIN slot_counts sc ON sc.label = c.label AND sc.slot = ts.slot
  GROUP BY ts.rid, c.label
),
scores AS (
  SELECT t.rid, t.id, t.label, c.label AS cls, ln((c.n_c + 1.0) / (tot.n + tot.c)) + coalesce(l.ll, 0) AS score
  FROM test t CROSS JOIN classes c CROSS JOIN tot LEFT JOIN lik l ON l.rid = t.rid AND l.cls = c.label
),
predicted AS (
  SELECT rid, id, label, cls AS prediction FROM scores
  QUALIFY row_number() OVER (PARTITION BY rid ORDER BY score DESC, cls) = 1
)"""


_BAYES_TEST = _bayes_sql("u < 0.75", "SELECT * FROM vectors WHERE u >= 0.75")

BAYES_PRICE_BANDS_SQL = f"{_BAYES_TEST} SELECT id, label, prediction FROM predicted"

SAVE_AND_RELOAD_MODEL_SQL = BAYES_PRICE_BANDS_SQL

CONFUSION_COUNTS_SQL = f"""{_BAYES_TEST}
SELECT label, prediction, count(*) AS count FROM predicted GROUP BY label, prediction"""

PER_BAND_RECALL_SQL = f"""{_BAYES_TEST}
SELECT label, count(*) AS n_test, count(*) FILTER (WHERE label = prediction) AS hits,
       count(*) FILTER (WHERE label = prediction) / count(*) AS recall
FROM predicted GROUP BY label"""

MISCLASSIFIED_ROWS_SQL = f"{_BAYES_TEST} SELECT id, label, prediction FROM predicted WHERE label <> prediction"

HIT_MISS_COUNTS_SQL = f"""{_BAYES_TEST}, hm AS (
  SELECT count(*) FILTER (WHERE label = prediction) AS hits, count(*) FILTER (WHERE label <> prediction) AS misses
  FROM predicted
)
SELECT hits, misses, CASE WHEN hits + misses > 0 THEN hits / (hits + misses) END AS accuracy FROM hm"""

SPLIT_SHAPES_SQL = f"""{_MODEL_ROWS}
SELECT '75/25' AS split, 'train' AS side, count(*) FILTER (WHERE u < 0.75) AS n_rows, 2 AS n_cols FROM model
UNION ALL SELECT '75/25', 'test', count(*) FILTER (WHERE u >= 0.75), 2 FROM model
UNION ALL SELECT '70/30', 'train', count(*) FILTER (WHERE u < 0.70), 2 FROM model
UNION ALL SELECT '70/30', 'test', count(*) FILTER (WHERE u >= 0.70), 2 FROM model"""

TRIP_FEATURE_VECTORS_SQL = f"{_MODEL_ROWS} SELECT id, label, slots, size FROM vectors"

LABEL_FREQUENCY_INDEX_SQL = f"""{_MODEL_ROWS}, counts AS (
  SELECT label, count(*) AS count FROM model WHERE u < 0.70 GROUP BY label
)
SELECT label, count,
       CAST(row_number() OVER (ORDER BY count DESC, CAST(label AS VARCHAR)) - 1 AS DOUBLE) AS indexed_label
FROM counts"""

CATEGORICAL_SLOT_MAP_SQL = f"""{_MODEL_ROWS}, train AS (SELECT * FROM vectors WHERE u < 0.70),
slot_ids AS (SELECT CAST(s AS INTEGER) AS slot FROM range(0, (SELECT max(size) FROM vectors)) t(s)),
seen AS (
  SELECT i.slot, count(*) FILTER (WHERE list_contains(t.slots, i.slot)) AS ones,
         count(*) FILTER (WHERE NOT list_contains(t.slots, i.slot)) AS zeros
  FROM slot_ids i CROSS JOIN train t GROUP BY i.slot
)
SELECT slot, 0.0::DOUBLE AS value, 0 AS category FROM seen WHERE zeros > 0
UNION ALL
SELECT slot, 1.0::DOUBLE, CASE WHEN zeros > 0 THEN 1 ELSE 0 END FROM seen WHERE ones > 0"""

_REQUEST_ROWS = f"""SELECT r.request_id AS rid, r.request_id AS id, NULL::INTEGER AS label,
         CASE WHEN {' AND '.join(f'r.{c} IS NOT NULL' for c in TRIPS.id_columns)} THEN {_slots_sql('r')} END AS slots
  FROM (
    SELECT v.request_id, {', '.join(f'j_{c}.id AS {c}_id' for c in TRIPS.categorical)},
           CASE WHEN v.duration IS NULL OR (CAST(v.duration AS VARCHAR) = 'nan') THEN NULL
                ELSE CAST(len(list_filter(df.cuts, lambda s: s <= v.duration)) AS INTEGER) END AS duration_buckets
    FROM quote_requests v CROSS JOIN d_final df
    {_encoding._lookup_joins()}
  ) r CROSS JOIN w"""

SCORE_QUOTE_REQUESTS_SQL = f"""{_bayes_sql('true', _REQUEST_ROWS + ' WHERE slots IS NOT NULL')}
SELECT q.request_id, p.prediction FROM quote_requests q LEFT JOIN predicted p ON p.rid = q.request_id"""
