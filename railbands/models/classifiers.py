"""The five price-band classifiers, each a ``PipelineModel`` that adds an integer ``prediction``.

All fitting is done by Spark's distributed estimators.  Predictions are always original labels:

* naive Bayes, logistic regression and one-vs-rest are trained on each label's position among the
  training labels sorted ascending and decode the position afterwards, so an empty band cannot shift
  the labels and a label unseen in training is never predicted;
* the trees index labels by frequency (ties compared as text), mark vector slots with few distinct values
  as categorical, and map the index-space prediction back to the label.
"""

from __future__ import annotations

from math import isqrt

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    NaiveBayes,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexer, VectorIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSITION = "_label_position"
# How deep trees are grown, not what they learn: each row remembers its current node (checkpointed every
# 10 levels in the checkpoint folder) instead of being routed from the root on every pass.  Measured on
# depth-30 forests this halves training time; a larger node-group memory budget did not help.
TREE_SCHEDULING = {"cacheNodeIds": True, "checkpointInterval": 10}
# Trees are grown on at most this many partitions, or on more once each of them has ROWS_PER_PARTITION rows.
TREE_PARTITIONS = 16
ROWS_PER_PARTITION = 100_000
RAW_PREDICTION = "_predicted_position"


def training_labels(train: DataFrame, label: str = "label") -> list[int]:
    """Distinct non-NULL training labels, ascending (one value per class reaches the driver)."""
    rows = train.where(F.col(label).isNotNull()).select(label).distinct().collect()
    return sorted(int(r[0]) for r in rows)


def _array_sql(values: list[int]) -> str:
    return "array(" + ", ".join(str(int(v)) for v in values) + ")"


def _to_position(labels: list[int], label: str) -> SQLTransformer:
    return SQLTransformer(statement=(
        f"SELECT *, CAST(array_position({_array_sql(labels)}, `{label}`) - 1 AS DOUBLE) AS {POSITION} "
        f"FROM __THIS__"))


def _from_position(labels: list[int], out: str = "prediction") -> SQLTransformer:
    return SQLTransformer(statement=(
        f"SELECT *, CAST(element_at({_array_sql(labels)}, CAST({RAW_PREDICTION} AS INT) + 1) AS INT) AS {out} "
        f"FROM __THIS__"))


def _positional(estimator, train: DataFrame, label: str) -> PipelineModel:
    labels = training_labels(train, label)
    if not labels:
        raise ValueError("no training rows")
    to_pos = _to_position(labels, label)
    fitted = estimator.fit(to_pos.transform(train).where(F.col(POSITION) >= 0))
    return PipelineModel(stages=[fitted, _from_position(labels)])


def naive_bayes(train: DataFrame, smoothing: float = 1.0, label: str = "label",
                features: str = "features") -> PipelineModel:
    """Multinomial naive Bayes with additive smoothing."""
    nb = NaiveBayes(smoothing=smoothing, modelType="multinomial", labelCol=POSITION, featuresCol=features,
                    predictionCol=RAW_PREDICTION)
    return _positional(nb, train, label)


def logistic_regression(train: DataFrame, label: str = "label", features: str = "features",
                        max_iter: int = 100, reg_param: float = 0.0, tol: float = 1e-6,
                        fit_intercept: bool = True, standardization: bool = True) -> PipelineModel:
    """Multinomial logistic regression (Spark's defaults: 100 iterations, no regularisation)."""
    lr = LogisticRegression(labelCol=POSITION, featuresCol=features, predictionCol=RAW_PREDICTION,
                            maxIter=max_iter, regParam=reg_param, tol=tol, fitIntercept=fit_intercept,
                            standardization=standardization, family="multinomial")
    return _positional(lr, train, label)


def one_vs_rest(train: DataFrame, label: str = "label", features: str = "features", max_iter: int = 10,
                tol: float = 1e-6, fit_intercept: bool = True, parallelism: int = 4) -> PipelineModel:
    """One binary logistic regression per training label; the highest raw score wins.

    ``parallelism`` fits that many binary models at once; the result does not depend on it.
    """
    base = LogisticRegression(maxIter=max_iter, tol=tol, fitIntercept=fit_intercept)
    ovr = OneVsRest(classifier=base, labelCol=POSITION, featuresCol=features, predictionCol=RAW_PREDICTION,
                    parallelism=parallelism)
    return _positional(ovr, train, label)


def tree_partitions(n_rows: int) -> int:
    """The most partitions that pay when trees are grown on ``n_rows`` rows.

    Every partition counts the labels of all nodes of a level on its own, so many small ones cost more than they
    share out."""
    return max(TREE_PARTITIONS, n_rows // ROWS_PER_PARTITION)


def split_by_threshold(rows: DataFrame, features: str) -> DataFrame:
    """``rows`` with the two-valued slots of ``features`` described as numbers instead of categories.

    Two categories can be parted in one way only, which is also the only threshold between them, and a threshold
    needs no set lookup per row and slot."""
    slots = rows.schema[features].metadata["ml_attr"]
    numeric = [{"idx": slot["idx"]} for kind in slots["attrs"].values() for slot in kind]
    return rows.withMetadata(features, {"ml_attr": slots | {"attrs": {"numeric": numeric}}})


def count_equal_rows(rows: DataFrame, *cols: str) -> DataFrame:
    """Each distinct row of ``cols`` once, with the number of its copies as ``weight``.

    A single tree only adds up rows, so it is the same tree when grown on these, and time stops growing with the
    copies.  A forest draws every row on its own and needs them all."""
    return rows.groupBy(*cols).agg(F.count("*").cast("double").alias("weight"))


def _tree_pipeline(tree, train: DataFrame, label: str, features: str, max_categories: int) -> PipelineModel:
    label_index = StringIndexer(inputCol=label, outputCol="indexedLabel", handleInvalid="keep").fit(train)
    # A slot value unseen in training (a category only test rows have) gets an extra category.
    slot_index = VectorIndexer(inputCol=features, outputCol="indexedFeatures", maxCategories=max_categories,
                               handleInvalid="keep").fit(train)
    rows = slot_index.transform(label_index.transform(train))
    categories = slot_index.categoryMaps
    if len(categories) == slot_index.numFeatures and all(len(c) <= 2 for c in categories.values()):
        rows = split_by_threshold(rows, "indexedFeatures")
        # Thresholds are looked for in as many rows as the square of this number, so in all: rare slots count too.
        n_rows = train.count()
        tree = tree.copy({tree.maxBins: max(tree.getMaxBins(), isqrt(n_rows) + 1)})
        if isinstance(tree, DecisionTreeClassifier):
            rows = count_equal_rows(rows, "indexedLabel", "indexedFeatures").coalesce(tree_partitions(n_rows))
            tree.setWeightCol("weight")
    decode = IndexToString(inputCol="indexed_prediction", outputCol="_predicted_text",
                           labels=label_index.labels)
    cast = SQLTransformer(statement="SELECT *, CAST(_predicted_text AS INT) AS prediction FROM __THIS__")
    return PipelineModel(stages=[label_index, slot_index, tree.fit(rows), decode, cast])


def decision_tree(train: DataFrame, max_depth: int = 30, seed: int = 1, label: str = "label",
                  features: str = "features", max_categories: int = 4, max_bins: int = 32,
                  impurity: str = "gini") -> PipelineModel:
    """One classification tree on frequency-indexed labels and category-indexed slots."""
    tree = DecisionTreeClassifier(labelCol="indexedLabel", featuresCol="indexedFeatures",
                                  predictionCol="indexed_prediction", maxDepth=max_depth, seed=seed,
                                  maxBins=max_bins, impurity=impurity, minInstancesPerNode=1,
                                  minInfoGain=0.0, **TREE_SCHEDULING)
    return _tree_pipeline(tree, train, label, features, max_categories)


def random_forest(train: DataFrame, num_trees: int = 50, max_depth: int = 30, seed: int = 1,
                  label: str = "label", features: str = "features", max_categories: int = 4,
                  feature_subset: str = "auto", max_bins: int = 32) -> PipelineModel:
    """Bootstrap forest of ``num_trees`` trees; the majority vote is decoded to a label."""
    forest = RandomForestClassifier(labelCol="indexedLabel", featuresCol="indexedFeatures",
                                    predictionCol="indexed_prediction", numTrees=num_trees,
                                    maxDepth=max_depth, seed=seed, featureSubsetStrategy=feature_subset,
                                    maxBins=max_bins, bootstrap=True, **TREE_SCHEDULING)
    return _tree_pipeline(forest, train, label, features, max_categories)


CLASSIFIERS = {
    "naive_bayes": naive_bayes,
    "decision_tree": decision_tree,
    "logistic_regression": logistic_regression,
    "one_vs_rest": one_vs_rest,
    "random_forest": random_forest,
}
