"""The corpus operators applied to whole tables, each ``(spark, folder) -> DataFrame``.

``folder`` holds ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, quality, toxic) and ``embeddings.parquet`` (vec_id,
embedding, label).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosurge.llm import (
    embeddings, fingerprints, lines, mixing, neighbours, packing, passages, quality, shingles, suffixes, toxicity,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def line_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document that occur earlier in the corpus, exactly or nearly."""
    return lines.repeated_lines(table(spark, folder, "documents"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with a cosine of at least 0.95."""
    return embeddings.near_duplicates(table(spark, folder, "embeddings"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a fifth of the labels is held out of training."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    marks = labels.select("doc_id", "toxic").where(~held_out & F.col("toxic").isNotNull())
    field = toxicity.train(docs.select("doc_id", "text").join(marks, "doc_id"))
    scored = toxicity.tag(docs, field)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenized document lies in sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_path())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is of good quality, and whether it is kept."""
    scored = quality.score(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).alias("kept"))


def fingerprint_robustness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and their likeness."""
    return fingerprints.edit_robustness(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the weighted mix takes from each document."""
    mix = mixing.mix_sources(table(spark, folder, "documents"))
    return mixing.words_taken(mix).withColumnRenamed("id", "doc_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles are at least 75 % the same."""
    return shingles.similar_documents(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of earlier documents."""
    return passages.without_repeated_passages(table(spark, folder, "documents"), with_text=False)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 100-byte strings that start earlier."""
    return suffixes.without_repeated_bytes(table(spark, folder, "documents"), with_rest=False)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors by cosine of every fiftieth vector."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
