"""The corpus pipeline stage by stage, on stored documents with made-up odd rows: nulls, repeated ids, a clashing column."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def docs(spark, folder):
    stored = spark.read.parquet(f"{folder}/documents.parquet")
    sample = stored.orderBy("doc_id").limit(1)
    odd = [
        stored, sample,  # a row twice
        sample.withColumn("doc_id", F.lit(None).cast("bigint")),
        sample.withColumns({"doc_id": F.lit(10_000_001).cast("bigint"), "text": F.lit(None).cast("string"), "lang": F.lit(None).cast("string")}),
        sample.withColumns({"doc_id": F.lit(10_000_002).cast("bigint"), "text": F.lit("")}),
    ]
    rows = odd[0]
    for more in odd[1:]:
        rows = rows.unionByName(more)
    return rows.withColumn("id", F.lit("other")).cache()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_filters_keep_most_rows_unchanged(spark, docs, folder, name, stage):
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    assert kept.exceptAll(docs).isEmpty()
    assert docs.count() / 2 < kept.count() < docs.count()


def test_one_row_of_a_repeated_id_stays(spark, docs, folder):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty()


def test_packing_places_every_document(spark, docs, folder):
    packed = corpus_pipeline.pack(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    fill = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("to"))
    assert fill.where("n > 4096 or n <> to").isEmpty()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_tables_give_empty_results(spark, docs, folder, name, stage):
    assert stage(spark, docs.limit(0), folder).isEmpty()
