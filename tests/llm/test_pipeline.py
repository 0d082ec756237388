"""The whole pipeline over the small tables: what each stage keeps and returns."""

import os

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_columns_and_only_known_documents(spark):
    base = os.path.join(data_dir(), "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, base)
        assert after.columns == docs.columns, name
        assert after.join(docs, "doc_id", "left_anti").count() == 0
        assert 0 < after.select("doc_id").distinct().count() <= docs.count()
        docs = after
    assert corpus_pipeline.run(spark, base).columns == ["doc_id", "n_tokens", "ids"]


def test_stages_take_odd_and_empty_tables(spark):
    base = os.path.join(data_dir(), "odd")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, base).count() > 0, name
        assert stage(spark, docs.where("false"), base).count() == 0, name
