"""The corpus pipeline: raw documents to packed training sequences, one stored table per stage.

Each stage takes (spark, docs, root) and returns a DataFrame that ``run`` writes as Parquet and
reads again as the next stage's documents, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.llm.decontamination import without_benchmark
from courtside.llm.exact_dedup import deduplicate_exactly
from courtside.llm.language_id import documents_with_language
from courtside.llm.packing import packed_sequences
from courtside.llm.simhash import one_of_each_group
from courtside.llm.staging import staged
from courtside.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return documents_with_language(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return deduplicate_exactly(docs)


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return one_of_each_group(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return without_benchmark(docs, read_table(spark, root, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return packed_sequences(docs)


STAGES = [
    ("language_id", known_language),
    ("exact_dedup", exact_copies),
    ("simhash_near_dedup", near_copies),
    ("decontamination", benchmark_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table of ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name)
    return docs
