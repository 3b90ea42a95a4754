"""Prepares the documents table for training: from raw texts to packed sequences.

``STAGES`` names the steps in order.  Each one takes the documents that the step
before it kept and returns those it keeps, with the same columns; the last one
returns the packed pieces.  Between steps the documents are written as Parquet in
the shared work folder, so a lost executor or a later step never repeats an
earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockrate.llm import (
    decontamination,
    encoding,
    languages,
    near_duplicates,
    packing,
    passages,
    tables,
)

# Percent of common word shingles from which documents are copies of each other.
NEAR_COPY = 80


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language: without text or without letters."""
    network = languages.trained_network(docs)
    known = languages.predict_languages(docs, network)
    if network.languages:
        known = known.where(F.col("lang_pred") != languages.UNKNOWN)
    return known.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return near_duplicates.without_near_duplicates(docs, NEAR_COPY)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier document; texts that are all repeat go."""
    cut = passages.remove_repeated_passages(docs)
    cut = cut.where("n_removed = 0 or text != ''")
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, length).otherwise(
            F.col("n_chars")))
    return cut.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = tables.read_table(spark, sf_dir, "benchmark")
    return decontamination.without_benchmark(docs, benchmark)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 1024 tokens."""
    return packing.pack_documents(docs, encoding.default_tokenizer())


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = tables.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, sf_dir), name)
    return docs
