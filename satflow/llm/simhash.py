"""Near copies by SimHash fingerprints, compared many at a time as bit planes.

Texts that share most of their word shingles get fingerprints that differ in
few bits.  Fingerprints are dealt into buckets so that any two within the
radius share one, and inside a bucket they are stored vertically: plane ``b``
holds bit ``b`` of every fingerprint.  One exclusive-or of a plane with itself
shifted by ``d`` then compares all pairs that lie ``d`` apart, and carry-save
counters, also kept as planes, add up the differing bits of all these pairs at
once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from satflow.llm.common import let, lower_ascii, split_words, whole_groups, written
from satflow.llm.components import connected_components
from satflow.sources.tables import table_path

BITS = 64
#: Fingerprints of a bucket that one task compares with as many others.
CHUNK = 4096


def shingle_hashes(text: Column, width: int) -> Column:
    """XXH64 (seed 42) of every run of ``width`` words, repeats included.

    A shorter text is one shingle, a text without words has none.
    """
    def hashed(words: Column) -> Column:
        runs = F.transform(
            F.slice(words, F.lit(1), F.greatest(F.size(words) - (width - 1), F.lit(1))),
            lambda w, i: F.xxhash64(F.concat_ws(" ", w, *[F.get(words, i + k) for k in range(1, width)])))
        return F.when(F.size(words) == 0, F.array().cast("array<bigint>")).otherwise(runs)

    return let(split_words(lower_ascii(text)), hashed)


def majority_bits(hashes: pd.Series) -> pd.Series:
    """The fingerprint of each list of hashes: bits set in more than half of them."""
    out = np.zeros(len(hashes), np.int64)
    for i, h in enumerate(hashes):
        if len(h):
            # Little-endian bytes and bits keep bit b of the hash at column b.
            bits = np.unpackbits(np.ascontiguousarray(h, "<i8").view(np.uint8).reshape(-1, 8),
                                 axis=1, bitorder="little")
            top = 2 * bits.sum(axis=0, dtype=np.int64) > len(h)
            out[i] = np.packbits(top, bitorder="little").view("<i8")[0]
    return pd.Series(out)


def _plane(flags: np.ndarray) -> int:
    """Flags as one long integer, flag i at bit i."""
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def _places(plane: int, n: int) -> np.ndarray:
    flags = np.frombuffer(plane.to_bytes((n + 7) // 8, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(flags, count=n, bitorder="little"))


def near_at(planes: Sequence[int], apart: int, valid: int, radius: int) -> int:
    """Which rows differ from the row ``apart`` further on in at most ``radius`` bits.

    The counters start so high that the first difference beyond the radius
    carries out of them.  Once every pair has, the other planes are skipped.
    """
    width = (radius + 1).bit_length()
    start = (1 << width) - (radius + 1)
    counters = [valid if start >> k & 1 else 0 for k in range(width)]
    alive = valid
    for b, plane in enumerate(planes):
        carry = (plane ^ plane >> apart) & alive
        for k in range(width):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        alive &= ~carry
        if b % 8 == 7 and not alive:
            break
    return alive


def links(cells: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join, within each cell, all rows connected by near pairs.

    ``cells`` is sorted.  Every row gets at most one link, to the first row of
    its connected group, so a cell of near copies gives no quadratic output.
    """
    n = len(cells)
    bits = np.unpackbits(prints.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = [_plane(bits[:, b]) for b in range(BITS)]
    root = np.arange(n)
    for apart in range(1, n):
        same = cells[apart:] == cells[:-apart]
        if not same.any():
            break
        found = _places(near_at(planes, apart, _plane(same), radius), n)
        for i in found[root[found] != root[found + apart]]:
            a, b = i, i + apart
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            root[max(a, b)] = min(a, b)
        while (root != root[root]).any():
            root = root[root]
    joined = np.flatnonzero(root != np.arange(n))
    return prints[joined], prints[root[joined]]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Edges ``a, b`` that connect all distinct fingerprints within ``radius`` bits.

    ``prints`` has one column ``fp`` without repeats.  The bits are cut into
    ``radius + 2`` blocks; two fingerprints in reach agree in at least two of
    them, so each pair of blocks makes one table of buckets.  A bucket over
    ``CHUNK`` rows is cut into chunks, and every two chunks meet in a cell of
    their own: no task holds more, and no pair is left out.
    """
    edges = np.linspace(0, BITS, radius + 3).astype(int)
    masks = [((1 << int(b)) - (1 << int(a))) for a, b in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << BITS) if m >> (BITS - 1) else m
    keys = F.array(*[F.struct(F.lit(t).alias("table"), F.col("fp").bitwiseAND(F.lit(signed(x | y))).alias("bits"))
                     for t, (x, y) in enumerate(combinations(masks, 2))])
    dealt = prints.select("fp", F.inline(keys))
    shared = (dealt.groupBy("table", "bits").agg(F.count("*").alias("n")).where("n > 1")
              .select("table", "bits", F.ceil(F.col("n") / CHUNK).alias("chunks")))
    own = F.pmod(F.xxhash64("fp"), F.col("chunks"))
    cells = (dealt.join(shared, ["table", "bits"])
             .select("fp", "table", "bits", own.alias("own"),
                     F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("chunks") - 1)).alias("other"))
             .select("fp", F.xxhash64("table", "bits", F.least("own", "other"),
                                      F.greatest("own", "other")).alias("cell")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in whole_groups(batches, "cell"):
            a, b = links(part["cell"].to_numpy(), part["fp"].to_numpy(), radius)
            yield pd.DataFrame({"a": a, "b": b})

    return (cells.repartition("cell").sortWithinPartitions("cell")
            .mapInPandas(compare, "a bigint, b bigint"))


def _marked(spark: SparkSession, docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, copy, place, fp`` of every document, written.

    ``copy`` is a hash of the text and ``place`` numbers the rows.
    """
    hashed = docs.select(
        "doc_id", F.xxhash64("text").alias("copy"), F.monotonically_increasing_id().alias("place"),
        shingle_hashes(F.col("text"), width).alias("hashes"))
    return written(spark, hashed.select(
        "doc_id", "copy", "place", F.pandas_udf(majority_bits, "bigint")("hashes").alias("fp")), "fingerprints")


def _groups(spark: SparkSession, marked: DataFrame, radius: int) -> DataFrame:
    """``fp, first``: the first row, by ``doc_id``, of all that each fingerprint reaches."""
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "place", "copy")
    prints = written(spark, marked.groupBy("fp").agg(F.min(order).alias("first")), "prints")
    found = connected_components(spark, near_links(prints.select("fp"), radius))
    joined = prints.join(found.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component"))
    firsts = joined.groupBy("component").agg(F.min("first").alias("first"))
    return joined.select("fp", "component").join(firsts, "component").select("fp", "first")


def near_copy_groups(spark: SparkSession, docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    ``docs`` needs ``doc_id`` and ``text``.  Two documents are linked if their
    fingerprints, over shingles of ``width`` words, differ in at most
    ``radius`` bits; ``component_id`` is the smallest ``doc_id`` reachable over
    any number of links.  Texts without words, nulls included, have fingerprint
    zero and are linked like any other.  Repeated rows stay and share a group.
    A null ``doc_id`` names a group only if the group has no other.
    """
    marked = _marked(spark, docs, width)
    groups = _groups(spark, marked, radius)
    return marked.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"))


def without_near_copies(spark: SparkSession, docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near copies: the smallest ``doc_id``.

    Rows are found again by their id and a hash of their text; of rows equal in
    both, one stays.
    """
    firsts = (_groups(spark, _marked(spark, docs, width), radius)
              .select(F.col("first.doc_id").alias("doc_id"), F.col("first.copy").alias("copy")).distinct())
    told = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"),
                       F.xxhash64("text").alias("text_hash"))
    kept = told.join(firsts, told["id"].eqNullSafe(firsts["doc_id"]) & (told["text_hash"] == firsts["copy"]))
    order = Window.partitionBy("id", "text_hash").orderBy("id")
    return kept.withColumn("nth", F.row_number().over(order)).where("nth = 1").select("row.*")


def near_copy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return near_copy_groups(spark, spark.read.parquet(table_path(tables_dir, "documents")))
