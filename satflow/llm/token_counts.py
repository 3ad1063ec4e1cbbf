"""Tokens of whole texts, counted by a tokenizer that is compiled to a transducer."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satflow.llm.packing import default_tokenizer
from satflow.llm.transducer import transducer
from satflow.sources.tables import table_path


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``docs`` needs ``doc_id`` and ``text``; ``tokenizer`` is the path of a tokenizer file
    that every executor can read.  The counts are those of the tokenizer's own
    library, without tokens added at the ends; the text of a special token counts
    as that token.  ``n_bytes`` is the length in UTF-8, and ``over_limit`` says that
    there are more than ``limit`` tokens.  A null text is empty.  Repeated rows are
    counted each, and no rows give no rows.  A tokenizer that splits texts in an
    unknown way raises an error.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("text")
            n_bytes = pc.fill_null(pc.binary_length(text), 0).cast(pa.int64())
            tokens = pa.array(transducer(tokenizer).count(text.to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), n_bytes, tokens], ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def token_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 2048 tokens."""
    return count_tokens(spark.read.parquet(table_path(tables_dir, "documents")), default_tokenizer())
