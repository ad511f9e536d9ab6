"""Toxicity and quality scores: held-out accuracy, fairness to groups, odd rows."""

import pytest

from railbands.llm.labelled import sample_labelled
from railbands.llm.quality import fit_quality, quality_scores, score_quality
from railbands.llm.toxicity import fit_toxicity, remove_toxic, score_toxicity, text_score, toxicity_scores
from railbands.sources.tables import read_table
from tests.llm.helpers import clashing, documents, odd_texts, prose


@pytest.mark.parametrize(("query", "label", "accuracy"), [(score_toxicity, "toxic", 0.97), (score_quality, "quality", 0.98)])
def test_held_out_accuracy(spark, data_root, query, label, accuracy):
    folder = f"{data_root}/sf0.1"
    scored = query(spark, folder)
    truth = read_table(spark, folder, "labels").select("doc_id", label).where(f"{label} is not null")
    rows = scored.where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 500
    assert sum(r.predicted == r[label] for r in rows) / len(rows) >= accuracy


def made_up_sentences(spark):
    """Invented sentences: rude ones mention one group far more often than friendly ones do."""
    rude = [f"those women are {w} and {prose(i, 3)}" for i in range(60) for w in ("stupid", "pathetic")]
    kind = [f"the people are {w} and {prose(i + 100, 3)}" for i in range(60) for w in ("helpful", "friendly")]
    docs = documents(spark, rude + kind)
    labels = spark.createDataFrame([(i, int(i < len(rude))) for i in range(len(rude + kind))], "doc_id long, toxic int")
    return sample_labelled(docs.select("doc_id", "text"), labels, "toxic", 1000)


def test_swapping_terms_lowers_scores_of_neutral_mentions(spark):
    sample = made_up_sentences(spark)
    plain, regular = fit_toxicity(sample, swap_penalty=0.0), fit_toxicity(sample)
    neutral = "women came to the market"
    assert text_score(neutral, plain) > 0.5 > text_score(neutral, regular)
    assert text_score("those people are stupid", regular) > 0.5 > text_score("women are helpful", regular)


def test_odd_rows(spark):
    docs = clashing(documents(spark, odd_texts()))
    model = fit_toxicity(made_up_sentences(spark))
    for scored in (toxicity_scores(docs, model), quality_scores(docs, ({}, 0.3))):
        rows = scored.collect()
        assert len(rows) == 9 and all(0 <= r.score <= 1 for r in rows)
    assert remove_toxic(docs, ({}, -3.0)).collect() == docs.collect()
    assert toxicity_scores(docs.limit(0), model).collect() == []
    assert quality_scores(docs.limit(0), ({}, 0.0)).collect() == []
    nothing = sample_labelled(docs.select("doc_id", "text"), spark.createDataFrame([], "doc_id long, x int"), "x", 10)
    assert fit_toxicity(nothing)[0] == fit_quality(nothing)[0] == {}
