"""The stages of the corpus pipeline over the smallest tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    return rows.withColumn("toxicity", F.lit("a column of the caller")).withColumn("code", F.lit(1))


def test_stages_keep_the_columns_and_most_documents(spark, data_dir, docs):
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, f"{data_dir}/sf0.001")
        assert kept.dtypes == docs.dtypes, name
        assert kept.count() > 0.7 * before, name


def test_stages_accept_no_documents(spark, data_dir, docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), f"{data_dir}/sf0.001").count() == 0


def test_run_packs_what_is_left(spark, data_dir):
    pieces = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    left = pieces.select("doc_id").distinct().count()
    assert 0 < left < spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").count()
