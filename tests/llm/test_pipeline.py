"""The corpus pipeline from documents to packed sequences."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_takes_effect(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        after = spark.read.parquet(f"{tmp_path}/{name}")
        assert after.columns == docs.columns
        kept.append(after.count())
        if name == "personal_data":
            assert after.where("text like '%[EMAIL]%'").count() > 0
            assert after.where("n_chars <> length(text)").count() == 0
        docs = after
    assert kept[0] > kept[1] > kept[2] > kept[3] == kept[4] > 0.7 * kept[0]


def test_run_packs_the_odd_tables(spark, data_root):
    assert corpus_pipeline.run(spark, f"{data_root}/odd").selectExpr("max(offset + length)").first()[0] <= 2048


def test_stages_keep_columns_with_any_name(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = docs.withColumns({"a`b": F.lit(1), "parts": F.expr("named_struct('a-b', 2, 'c d', array(3))")})
    for table in (odd, odd.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, table, folder)
            assert kept.columns == odd.columns
            rows = kept.collect()
            assert all(r["a`b"] == 1 and r["parts"]["a-b"] == 2 for r in rows)
            assert bool(rows) == (table is odd)
