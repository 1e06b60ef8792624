"""Corpus jobs: each takes a session and a folder of tables and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shapetally.llm.exact_copies import exact_copies
from shapetally.llm.main_text import ChainField, main_texts, markup_labels
from shapetally.llm.mixing import mix_sources
from shapetally.llm.near_duplicates import near_duplicates
from shapetally.llm.packing import pack_batches
from shapetally.llm.personal_data import personal_data
from shapetally.llm.repeated_passages import repeated_passages
from shapetally.llm.tables import corpus_table
from shapetally.llm.token_counts import prefix_token_counts, token_totals
from shapetally.llm.toxicity import toxicity_scores
from shapetally.llm.vector_duplicates import vector_duplicates

CONTEXT_TOKENS = 512


def _vocabulary(tokenizer_dir: str | None) -> str:
    """Content of the tokenizer file in ``tokenizer_dir``, or else in TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def exact_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its group of identical texts and the row that stays."""
    return exact_copies(corpus_table(spark, source_dir, "documents"))


def document_token_counts(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None, context: int = CONTEXT_TOKENS
) -> DataFrame:
    """Size of every document in bytes and tokens, and how much of it fits the context.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    counts = prefix_token_counts(corpus_table(spark, source_dir, "documents"), _vocabulary(tokenizer_dir), context)
    return counts.withColumn("over_limit", F.col("n_tokens") > context)


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its class of near-duplicate texts and its number of links."""
    return near_duplicates(corpus_table(spark, source_dir, "documents"))


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mixture of all sources by weight takes from every document."""
    return mix_sources(corpus_table(spark, source_dir, "documents")).documents


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Length bucket and batch of every row of ``docs``, lengths counted in tokens.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    counts = token_totals(docs, _vocabulary(tokenizer_dir))
    return pack_batches(counts, counts["n_tokens"])


def packed_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's length bucket and batch."""
    return pack_documents(corpus_table(spark, source_dir, "documents"))


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of ``docs``, learned from their labels outside the held-out fifth."""
    marked = labels.select(F.col("doc_id").alias("id"), F.col("toxic").alias("label")).where(~held_out(F.col("id")))
    examples = docs.select(F.col("doc_id").alias("id"), "text").join(marked, "id")
    return toxicity_scores(docs, examples)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, with the labelled documents behind it."""
    scores = score_documents(corpus_table(spark, source_dir, "documents"), corpus_table(spark, source_dir, "labels"))
    return scores.withColumn("held_out", held_out(F.col("doc_id")))


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document, disguised forms included."""
    return personal_data(corpus_table(spark, source_dir, "documents"))


def duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding with its near-duplicates of the same label."""
    return vector_duplicates(corpus_table(spark, source_dir, "embeddings"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page, by a field trained on pages that mark their article."""
    pages = corpus_table(spark, source_dir, "pages")
    return main_texts(pages, ChainField.fit(markup_labels(pages)))


def document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the words it loses because their passage occurs again."""
    return repeated_passages(corpus_table(spark, source_dir, "documents"))
