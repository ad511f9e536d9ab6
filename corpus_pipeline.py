"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before kept, read from the table it wrote: toxic documents go,
one document of each group of near copies stays, documents with benchmark passages go, personal data is
replaced, and what is left is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbands.llm import decontamination, packing, personal_data, simhash, toxicity
from railbands.llm.batches import keyed_texts
from railbands.llm.labelled import sample_labelled
from railbands.session import new_work_dir
from railbands.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, fitted on the labelled ones, does not reject."""
    sample = sample_labelled(keyed_texts(docs, "doc_id", "text"), read_table(spark, sf_dir, "labels"), "toxic",
                             toxicity.TRAINING_ROWS)
    return toxicity.remove_toxic(docs, toxicity.fit_toxicity(sample))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked."""
    return simhash.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and the text lengths brought up to date."""
    selector = personal_data.fit_selector(keyed_texts(docs, "doc_id", "text"))
    clean = personal_data.redact_personal_data(docs, selector)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs, packing.read_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; every stage's result is written and read again."""
    folder = new_work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
