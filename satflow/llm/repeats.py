"""Long passages that repeat across a collection, removed after their first place.

Templates, quotes and boilerplate repeat inside texts that otherwise differ.
Every string of a given length that also starts earlier in the collection is
removed, byte by byte.  A suffix array finds equal strings as neighbours; here
it is built only where strings can repeat at all.  Each string has an anchor
that depends on its bytes alone, so equal strings meet under one anchor, and
texts whose anchors are unique are never sorted or moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from satflow.llm.anchors import BLOCK, segments
from satflow.llm.common import byte_views, slices, whole_groups, written
from satflow.llm.suffixes import sort_suffixes
from satflow.sources.tables import table_path

RUN = "anchor bigint, content bigint, known boolean, doc_id bigint, copy bigint, first bigint, last bigint"
#: Order of documents: by id, unnamed ones last, then by text.
DOCUMENT = ("doc_id IS NULL", "doc_id", "copy")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("text").alias("copy"),
                       F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("data"))


def window_runs(docs: DataFrame, width: int) -> DataFrame:
    """Runs of neighbouring windows with one anchor, for every whole text.

    A run whose content came earlier in the same piece of a batch is already
    ``known`` to repeat.  It gets an anchor of its own, so that a passage found
    in very many texts sends few rows to the task that compares it.  Rows equal in
    id and text are one document: a batch makes its runs once, and runs of
    different batches get equal anchors, by which the later ones are left out.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "data"):
            batch = batch.sort_by([("doc_id", "ascending"), ("copy", "ascending")])
            name = batch.column("doc_id").fill_null(0).to_numpy()
            unnamed = batch.column("doc_id").is_null().to_numpy(zero_copy_only=False)
            copy = batch.column("copy").to_numpy()
            again = np.zeros(len(batch), bool)
            again[1:] = (np.diff(name) == 0) & (unnamed[1:] == unnamed[:-1]) & (copy[1:] == copy[:-1])
            found, rows = [], []
            for row, data in enumerate(byte_views(batch.column("data"))):
                if again[row]:
                    continue
                for at in range(0, max(len(data) - width + 1, 0), BLOCK):
                    first, last, anchor, content = segments(data[at:at + BLOCK + width - 1], width)
                    found.append((first + at, last + at, anchor.view(np.int64), content.view(np.int64)))
                    rows.append(np.full(len(first), row))
            if not found:
                continue
            first, last, anchor, content = map(np.concatenate, zip(*found))
            row = np.concatenate(rows)
            order = np.lexsort((np.arange(len(row)), content, anchor))
            known = np.zeros(len(row), bool)
            known[order[1:]] = (np.diff(anchor[order]) == 0) & (np.diff(content[order]) == 0)
            anchor = np.where(known, content * 31 + first * 0x9E3779B1 + copy[row] * 7 + name[row], anchor)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(content), pa.array(known), batch.column("doc_id").take(pa.array(row)),
                 batch.column("copy").take(pa.array(row)), pa.array(first), pa.array(last)],
                names=[c.split(" ")[0] for c in RUN.split(", ")])

    return _keyed(docs).mapInArrow(runs, RUN)


def _first_places(runs: pd.DataFrame, width: int) -> pd.DataFrame:
    """Starts of windows that repeat an earlier one, for runs under the same anchors."""
    data = np.frombuffer(b"".join(runs["bytes"]), np.uint8)
    sizes = runs["bytes"].map(len).to_numpy()
    counts = sizes - width + 1
    run = np.repeat(np.arange(len(runs)), counts)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = (np.cumsum(sizes) - sizes)[run] + within
    order, rank = sort_suffixes(data, starts, width)
    shared = np.flatnonzero(np.bincount(rank, minlength=len(rank))[rank] > 1)
    order, rank = order[shared], rank[shared]
    # Runs come sorted by document and place, so the least run number is the earliest.
    by = np.lexsort((within[order], run[order], rank))
    later = order[by][np.concatenate([[False], np.diff(rank[by]) == 0])] if len(by) else order
    later = np.sort(later)
    row, start = run[later], runs["first"].to_numpy()[run[later]] + within[later]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (np.diff(start) != 1)])) if len(row) else row
    end = np.concatenate([new[1:], [len(row)]]) - 1 if len(row) else row
    return pd.DataFrame({
        "nameless": runs["nameless"].to_numpy()[row[new]], "doc_id": runs["doc_id"].to_numpy()[row[new]],
        "copy": runs["copy"].to_numpy()[row[new]], "first": start[new], "last": start[end]})


def repeated_windows(spark: SparkSession, docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, copy, first, last``: starts of all windows that also start earlier."""
    same = Window.partitionBy("anchor", "content").orderBy(*[F.expr(c) for c in DOCUMENT], "first")
    anchor = Window.partitionBy("anchor")
    runs = (window_runs(docs, width)
            .withColumn("varied", F.min("content").over(anchor) != F.max("content").over(anchor))
            .withColumn("place", F.rank().over(same)).withColumn("nth", F.row_number().over(same))
            # Runs that share a place come from repeated rows; one of them stands for all.
            .where("nth = place").withColumn("repeats", F.expr("known OR place > 1"))
            .where("repeats OR varied"))
    runs = written(spark, runs.select("anchor", "repeats", "doc_id", "copy", "first", "last"), "runs")
    # Of equal runs only the first is sorted; the later ones repeat it as a whole.
    open_ = (runs.where("NOT repeats").groupBy("doc_id", "copy")
             .agg(F.collect_list(F.struct("anchor", "first", "last")).alias("runs")))
    texts = _keyed(docs).alias("d").join(
        open_.alias("o"), F.expr("d.doc_id <=> o.doc_id AND d.copy = o.copy")).select(
        "d.doc_id", "d.copy", "runs", "data")
    cut = F.transform("runs", lambda r: F.struct(
        r["anchor"].alias("anchor"), r["first"].alias("first"),
        F.substring("data", (r["first"] + 1).cast("int"), (r["last"] - r["first"] + width).cast("int")).alias("bytes")))
    # A column of numbers with a null in it would reach pandas as floats, which blur large ids.
    pieces = texts.select(F.col("doc_id").isNull().alias("nameless"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
                          "copy", F.inline(cut)).distinct()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in whole_groups(batches, "anchor"):
            part = part.sort_values(["nameless", "doc_id", "copy", "first"], ignore_index=True)
            yield _first_places(part, width)

    sorted_ = (pieces.repartition("anchor").sortWithinPartitions("anchor")
               .mapInPandas(compare, "nameless boolean, doc_id bigint, copy bigint, first bigint, last bigint")
               .select(F.when(~F.col("nameless"), F.col("doc_id")).alias("doc_id"), "copy", "first", "last"))
    return runs.where("repeats").select("doc_id", "copy", "first", "last").union(sorted_)


def remove_spans(data: np.ndarray, first: np.ndarray, last: np.ndarray, width: int,
                 whole: bool = False) -> tuple[bytes, int, int]:
    """The bytes outside all windows that start in the given ranges, their loss and its runs.

    With ``whole``, the rest of a UTF-8 character that a window cuts goes too.
    """
    edge = np.zeros(len(data) + 1, np.int64)
    np.add.at(edge, first, 1)
    np.add.at(edge, last + width, -1)
    gone = np.cumsum(edge)[:-1] > 0
    if whole:
        character = np.cumsum((data & 0xC0) != 0x80)
        gone = (np.bincount(character, gone) > 0)[character]
    spans = int(gone[:1].sum() + (np.diff(gone.astype(np.int8)) == 1).sum())
    return data[~gone].tobytes(), int(gone.sum()), spans


def remove_repeats(spark: SparkSession, docs: DataFrame, keep: list[str], width: int = 100,
                   whole: bool = False) -> DataFrame:
    """``row, kept, n_bytes, n_removed, n_spans`` for every document.

    ``docs`` needs ``doc_id`` and ``text``; ``row`` is a struct of the columns
    in ``keep``.  Texts are UTF-8 bytes, a null text has none, and no string
    crosses documents.  A byte goes if a string of ``width`` bytes that covers
    it also starts earlier: under a smaller ``doc_id`` (null ones come last),
    or earlier in the same text.  Strings are judged on the input.  ``kept`` is
    what remains, as bytes, since a span may end inside a character; ``whole``
    removes the rest of such a character.  Texts that
    share a ``doc_id`` are ordered by a hash; rows equal in both are one
    document, which does not repeat itself, and get the same result.
    """
    spans = repeated_windows(spark, docs, width).groupBy("doc_id", "copy").agg(
        F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))
    told = docs.select(F.struct(*keep).alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"),
                       F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("data"))
    joined = told.join(spans, told["id"].eqNullSafe(spans["doc_id"]) & (told["hash"] == spans["copy"]), "left")
    joined = joined.select("row", "data", "first", "last")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "data"):
            found = [(data.tobytes(), 0, 0) if first is None
                     else remove_spans(data, np.array(first), np.array(last), width, whole)
                     for data, first, last in zip(byte_views(batch.column("data")), batch.column("first").to_pylist(),
                                                  batch.column("last").to_pylist())]
            kept, removed, runs = zip(*found)
            sizes = [len(k) + r for k, r in zip(kept, removed)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                names=["row", "kept", "n_bytes", "n_removed", "n_spans"])

    schema = (StructType([joined.schema["row"]]).add("kept", "binary").add("n_bytes", "long")
              .add("n_removed", "long").add("n_spans", "long"))
    return joined.mapInArrow(cut, schema)


def without_repeats(spark: SparkSession, docs: DataFrame, width: int = 100) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text`` and ``n_chars`` brought up to date.

    Characters cut in half are dropped, and so are documents with nothing left;
    a text in which nothing repeats is not changed.
    """
    others = [c for c in docs.columns if c != "text"]
    told = remove_repeats(spark, docs, others or ["doc_id"], width, whole=True).where("octet_length(kept) > 0")
    told = told.select("row", F.col("kept").cast("string").alias("text"))
    return told.select(*[
        F.col("text") if c == "text" else F.length("text").cast(docs.schema[c].dataType).alias(c)
        if c == "n_chars" else F.col("row")[c].alias(c) for c in docs.columns])


def repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return remove_repeats(spark, docs, ["doc_id"]).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
