"""From raw documents to packed training sequences.

Each stage takes what the one before has kept.  Between stages the documents
are written to the shared folder, so a lost executor costs one stage's work at
most, and each stage can be looked at by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from satflow.llm.common import written
from satflow.llm.decontaminate import without_passages
from satflow.llm.packing import default_tokenizer, pack_documents
from satflow.llm.quality_rules import good_documents
from satflow.llm.repeats import without_repeats
from satflow.llm.simhash import without_near_copies
from satflow.sources.tables import table_path


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the voting rules find poor."""
    return good_documents(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_copies(spark, docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out long passages that an earlier document already has."""
    return without_repeats(spark, docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_passages(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of what is left into training windows."""
    return pack_documents(spark, docs, default_tokenizer(), with_ids=True)


STAGES = [
    ("quality rules", quality),
    ("near copies", near_copies),
    ("repeated passages", repeated_passages),
    ("benchmark leaks", benchmark_leaks),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces with their token ids."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = written(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
