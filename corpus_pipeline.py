"""From raw documents to packed training sequences.

Stages run in order, each on what the one before it kept: documents in no
known language go, then toxic ones, then all but one of each group of near
duplicates; the rest is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from advertlake.llm import jobs, language, near_duplicates, packing, toxicity
from advertlake.session import broadcast_if_small, work_dir


def _row_key() -> Column:
    """Names a row by its id and text, so that decisions also reach rows without an id."""
    return F.xxhash64("doc_id", "text")


def _without(docs: DataFrame, rejected: DataFrame, key: Column) -> DataFrame:
    """Documents whose ``key`` is not an ``id`` of ``rejected``, all columns kept."""
    folder = f"{work_dir(docs.sparkSession, 'rejected')}/ids"
    rejected.select("id").distinct().write.parquet(folder)
    gone = broadcast_if_small(docs.sparkSession.read.parquet(folder))
    return docs.join(gone, key == gone["id"], "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters, and those whose language stays unclear.

    The declared language and the source stand for a page's markup and host.
    """
    nothing = F.lit(None).cast("string")
    evidence = docs.select(
        _row_key().alias("id"), "text", F.col("lang").alias("declared"), nothing.alias("suffix"),
        F.col("source").alias("host"), F.lit("").alias("domain"),
    )
    return _without(docs, language.identify(evidence).where("not accepted"), _row_key())


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that a model learnt from the labels not held out finds toxic."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet").select(F.col("doc_id").alias("id"), "toxic")
    model = toxicity.train(docs.select(F.col("doc_id").alias("id"), "text"), labels.where(~toxicity.held_out("id")))
    scored = toxicity.score_texts(docs.select(_row_key().alias("id"), "text"), model)
    return _without(docs, scored.where("predicted = 1"), _row_key())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its 5-word n-grams.

    Of rows that repeat an id one stays. Rows without an id stay, as nothing names them.
    """
    folder = f"{work_dir(spark, 'near_duplicate_groups')}/groups"
    near_duplicates.similar_components(docs).write.parquet(folder)
    groups = spark.read.parquet(folder).where("doc_id is not null")
    kept = _without(docs, groups.where("component_id <> doc_id").select(F.col("doc_id").alias("id")), F.col("doc_id"))
    twice = groups.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("id"))
    if twice.isEmpty():
        return kept
    repeated = kept.join(twice, kept["doc_id"] == twice["id"], "left_semi")
    single = repeated.groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*")
    return _without(kept, twice, F.col("doc_id")).unionByName(single)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in sequences of 4096 tokens."""
    return packing.pack_documents(docs, jobs.word_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
