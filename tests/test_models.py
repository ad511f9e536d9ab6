"""Model jobs: the laws their results must satisfy where no closed form exists."""

from __future__ import annotations

import tempfile
import threading
from collections import Counter

import pytest
from pyspark.ml.feature import VectorIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from railbands.functions.keyed import keyed_uniform
from railbands.models.classifiers import count_equal_rows, decision_tree, split_by_threshold, tree_partitions
from railbands.plans import modelling, price_models
from railbands.plans.modelling import TRAIN_SHARE, prepare_model_data, training_rows
from railbands.plans.preparation import OUTPUTS, PreparationRun, run_preparation
from railbands.sources.tables import read_quotes


@pytest.fixture(scope="module")
def model_data(spark, mid_dir):
    return prepare_model_data(read_quotes(spark, mid_dir))


@pytest.mark.parametrize("job,model", [
    (price_models.tree_price_bands, "decision_tree"),
    (price_models.logistic_price_bands, "logistic_regression"),
    (price_models.one_vs_rest_price_bands, "one_vs_rest"),
    (price_models.forest_price_bands, "random_forest"),
])
def test_model_laws(spark, mid_dir, model_data, job, model):
    share = TRAIN_SHARE[model]
    test_ids = Counter(r.id for r in model_data.side(share, False).select("id").collect())
    train_labels = {r.label for r in model_data.side(share, True).select("label").distinct().collect()}
    rows = job(spark, mid_dir).collect()
    assert Counter(r.id for r in rows) == test_ids
    assert {r.prediction for r in rows} <= train_labels
    top_share = max(Counter(r.label for r in rows).values()) / len(rows)
    accuracy = sum(r.label == r.prediction for r in rows) / len(rows)
    assert accuracy >= 2 * top_share


def test_trees_are_grown_on_few_partitions(spark):
    """Each partition counts all nodes of a level, so small data must not be dealt over many of them."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        rows = training_rows(spark.range(80), tree_partitions(80))
        assert rows.rdd.getNumPartitions() == 16 and rows.count() == 80
        rows.unpersist()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_two_valued_slots_are_split_by_thresholds(spark):
    rows = spark.createDataFrame([(Vectors.dense(0.0, 1.0),), (Vectors.dense(1.0, 0.0),)], ["features"])
    indexed = VectorIndexer(inputCol="features", outputCol="indexed", maxCategories=4).fit(rows).transform(rows)
    slots = split_by_threshold(indexed, "indexed").schema["indexed"].metadata["ml_attr"]
    assert slots == {"attrs": {"numeric": [{"idx": 0}, {"idx": 1}]}, "num_attrs": 2}


def test_trees_find_a_slot_that_few_rows_have(spark):
    """One of 40,000 rows has the only slot that tells its label."""
    rare = F.col("id") == 7
    rows = spark.range(40_000).select(rare.cast("int").alias("label"), array_to_vector(F.array(
        rare.cast("double"), (F.col("id") % 2).cast("double"))).alias("features"))
    model = decision_tree(rows)
    assert model.transform(rows).where("prediction = 1 and label = 1").count() == 1
    assert model.transform(rows).where("prediction != label").count() == 0


def test_a_tree_is_grown_on_distinct_rows(spark):
    """Repeated rows count as often as they occur: 3 of the 4 rows with slot 1 have label 1."""
    rows = spark.createDataFrame([(0, 0.0)] * 5 + [(1, 1.0)] * 3 + [(0, 1.0)], "label int, slot double").select(
        "label", array_to_vector(F.array("slot", 1 - F.col("slot"))).alias("features"))
    assert sorted(r.weight for r in count_equal_rows(rows, "label", "features").collect()) == [1, 3, 5]
    model = decision_tree(rows)
    assert model.stages[2].getWeightCol() == "weight"
    assert {(r.features[0], r.prediction) for r in model.transform(rows).collect()} == {(0.0, 0), (1.0, 1)}


def test_models_are_fitted_side_by_side(model_data, monkeypatch):
    """Each fit waits for the other, so one after another would never end."""
    both = threading.Barrier(2, timeout=30)
    monkeypatch.setattr(modelling, "fit_model", lambda data, name: (both.wait(), name)[1])
    assert modelling.fit_models(model_data, ["b", "a"]) == {"b": "b", "a": "a"}


def test_exported_probabilities(spark, small_dir):
    rows = price_models.export_predictions(spark, small_dir).collect()
    for r in rows:
        assert abs(sum(r.probability) - 1) < 1e-9
    labels = sorted({r.prediction for r in rows})
    assert all(len(r.probability) >= len(labels) for r in rows)


def test_logistic_coefficients_reproduce_predictions(spark, small_dir):
    weights = price_models.logistic_coefficients(spark, small_dir).collect()
    by_label: dict[int, dict[int, float]] = {}
    for w in weights:
        by_label.setdefault(w.label, {})[w.slot] = w.weight
    vectors = price_models.trip_feature_vectors(spark, small_dir)
    test = vectors.where(keyed_uniform(F.col("id"), 7) >= F.lit(0.75)).collect()
    predicted = {r.id: r.prediction for r in price_models.logistic_price_bands(spark, small_dir).collect()}
    agree = 0
    for r in test:
        scores = {c: w[-1] + sum(w[s] for s in r.slots) for c, w in by_label.items()}
        agree += max(sorted(scores), key=lambda c: scores[c]) == predicted[r.id]
    assert agree >= 0.99 * len(test)


def test_preparation_refuses_existing_run_unless_asked(spark, small_dir):
    run_dir = tempfile.mkdtemp(prefix="prep-") + "/Result"
    quotes = read_quotes(spark, small_dir)
    first = {r.output: r.rows for r in run_preparation(spark, quotes, run_dir).collect()}
    with pytest.raises(FileExistsError):
        run_preparation(spark, quotes, run_dir)
    again = {r.output: r.rows for r in run_preparation(spark, quotes, run_dir, overwrite=True).collect()}
    assert again == first and first["correlation"] == 36 and first["price_histogram"] == 50


@pytest.mark.parametrize("stop_after", ["sample", "encoded_sample"])
def test_resumed_preparation_equals_an_uninterrupted_one(spark, small_dir, tmp_path, stop_after):
    quotes = read_quotes(spark, small_dir)
    whole, stopped = (PreparationRun(spark, quotes, f"{tmp_path}/{name}") for name in ("whole", "stopped"))
    whole.run()
    stopped.run(stop_after=stop_after)
    rerun = [r.output for r in stopped.run(resume=True).collect() if r.rerun]
    assert rerun == OUTPUTS[OUTPUTS.index(stop_after) + 1:]
    for output in OUTPUTS:
        assert sorted(map(str, stopped.read(output).collect())) == sorted(map(str, whole.read(output).collect()))
    assert not any(r.rerun for r in stopped.run(resume=True).collect())


def _u(seed, key):
    import hashlib

    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) / 4294967296


def _cuts(values, k):
    vals = sorted(v for v in values if v is not None and v == v)
    n = len(vals)
    return [vals[(i * n + k - 1) // k - 1] for i in range(1, k)] if n else []


def test_bayes_fit_on_train_only_brute_force(spark, small_dir):
    import math

    from railbands.functions.bands import nudge_repeated
    from railbands.plans.cleaning import valid_trips

    rows = [r.asDict() for r in valid_trips(read_quotes(spark, small_dir)).collect()]
    train = [r for r in rows if _u(7, r["id"]) < 0.75]
    test = [r for r in rows if _u(7, r["id"]) >= 0.75]
    cats = ["origin", "destination", "vehicle_type", "vehicle_class"]
    dicts = {}
    for c in cats:
        counts = Counter(r[c] for r in train if r[c] is not None)
        dicts[c] = {v: i for i, (v, _) in enumerate(sorted(counts.items(), key=lambda kv: (-kv[1], kv[0])))}
    splits = nudge_repeated(_cuts([r["price"] for r in train], 15), 0.0001)
    dcuts = _cuts([r["duration"] for r in train], 10)
    dkept = [c for i, c in enumerate(dcuts) if i == 0 or c != dcuts[i - 1]]

    def band(v, cuts):
        return None if v is None or v != v else sum(c <= v for c in cuts)

    def codes(r):
        return [dicts[c].get(r[c]) for c in cats] + [band(r["duration"], dkept)]

    model_rows = [(band(r["price"], splits), codes(r)) for r in train]
    model_rows = [(lab, cs) for lab, cs in model_rows if lab is not None and None not in cs]
    widths = [max(cs[b] for _, cs in model_rows) for b in range(5)]
    offsets = [sum(widths[:b]) for b in range(5)]
    d = sum(widths)

    def slots(cs):
        return [offsets[b] + v for b, v in enumerate(cs) if v is not None and v < widths[b]]

    labels = sorted({lab for lab, _ in model_rows})
    n_c = Counter(lab for lab, _ in model_rows)
    m = Counter((lab, s) for lab, cs in model_rows for s in slots(cs))
    big_m = {c: sum(v for (lab, _), v in m.items() if lab == c) for c in labels}
    want = Counter()
    for r in test:
        lab = band(r["price"], splits)
        cs = codes(r)
        if lab is None or cs[4] is None or any(r[c] is None for c in cats):
            continue
        scores = {c: math.log((n_c[c] + 1) / (len(model_rows) + len(labels)))
                  + sum(math.log((m[(c, s)] + 1) / (big_m[c] + d)) for s in slots(cs)) for c in labels}
        want[(r["id"], lab, max(labels, key=lambda c: (scores[c], -c)))] += 1
    got = Counter((r.id, r.label, r.prediction) for r in price_models.bayes_fit_on_train_only(spark, small_dir).collect())
    assert got == want
