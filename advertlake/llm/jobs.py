"""Jobs over stored tables: each takes (spark, tables_dir) and returns a DataFrame.

Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertlake.session import work_dir

from . import bit_codes, bpe, katz, language, main_text, near_duplicates, packing, pivots, token_counts, token_files, toxicity


def word_tokenizer() -> str:
    """Path of the lower-casing word BPE vocabulary."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_tokenizer() -> str:
    """Path of the byte-level BPE vocabulary."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _read(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").select(*columns)


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, each ended by id 2, and read them back."""
    folder = f"{work_dir(spark, 'token_files')}/corpus"
    token_files.write_token_files(_read(spark, tables_dir, "documents", "doc_id", "text"), folder, word_tokenizer(), end_id=2)
    return token_files.read_token_files(spark, folder)


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of all documents under the byte-level vocabulary, and whether they exceed 1024."""
    return token_counts.count_tokens(_read(spark, tables_dir, "documents", "doc_id", "text"), byte_tokenizer())


def packed_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents, each ended by id 1, into sequences of 4096 tokens."""
    return packing.pack_documents(_read(spark, tables_dir, "documents", "doc_id", "text"), word_tokenizer())


def encoded_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all documents with the word BPE vocabulary."""
    return bpe.encode_and_decode(_read(spark, tables_dir, "documents", "doc_id", "text"), word_tokenizer())


def exact_neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 highest integer inner products of every 50th vector with all others."""
    return pivots.top_inner_products(_read(spark, tables_dir, "embeddings", "vec_id", "embedding"), F.col("id") % 50 == 0)


def near_neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest found for every 20th vector, by one-bit codes and exact ranking."""
    return bit_codes.nearest_by_codes(_read(spark, tables_dir, "embeddings", "vec_id", "embedding"), F.col("id") % 20 == 0)


def main_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    return main_text.extract_main_text(_read(spark, tables_dir, "pages", "page_id", "url", "html"))


def page_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every stored web page, from its text, markup and address."""
    pages = _read(spark, tables_dir, "pages", "page_id", "url", "html")
    return language.identify(language.page_evidence(pages)).withColumnRenamed("id", "page_id")


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labels that are not held out."""
    docs = _read(spark, tables_dir, "documents", "doc_id", "text").withColumnRenamed("doc_id", "id")
    labels = _read(spark, tables_dir, "labels", "doc_id", "toxic").withColumnRenamed("doc_id", "id")
    model = toxicity.train(docs, labels.where(~toxicity.held_out("id")))
    scored = toxicity.score_texts(docs, model)
    return scored.select(F.col("id").alias("doc_id"), toxicity.held_out("id").alias("held_out"), "score", "predicted")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share at least 85 % of their 4-word n-grams."""
    return near_duplicates.similar_components(_read(spark, tables_dir, "documents", "doc_id", "text"), width=4, percent=85)


def text_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of all documents under a back-off model learnt from six sevenths of them."""
    return katz.score_corpus(_read(spark, tables_dir, "documents", "doc_id", "text"), katz.every_seventh)
