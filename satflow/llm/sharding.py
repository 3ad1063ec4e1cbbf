"""Shards of near-equal bytes, tokens and rows, by vector bin packing.

Shards that are even in bytes only can differ widely in tokens or rows, and the
fullest one holds up every reader.  Documents with equal texts form a group
that stays together, so a shard never needs another one to drop copies.
Small groups are dealt into a fixed number of lots by hash, a group that would
fill a lot is a lot of its own, and the lots, each a vector of bytes, tokens and
rows, are placed one by one where the dot product with what the shards still
lack is highest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from satflow.llm.common import written
from satflow.sources.tables import table_path

#: Lots per shard.  More lots make shards more even; the plan grows with them.
LOTS = 256


def place_lots(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each lot; ``sizes`` has a row (bytes, tokens, rows) per lot.

    Every measure is scaled to its fair share of one shard.  The largest lots
    go first.  The first measure leads: among the shards with room for a lot in
    it, the highest dot product with the residual capacity wins.
    """
    share = np.maximum(sizes.sum(axis=0) / shards, 1)
    lots = sizes / share
    room = np.ones((shards, lots.shape[1]))
    out = np.zeros(len(lots), int)
    for i in np.argsort(-lots[:, 0], kind="stable"):
        most = room[:, 0].max()
        open_ = room[:, 0] >= min(lots[i, 0], most)
        out[i] = np.argmax(np.where(open_, room @ lots[i], -np.inf))
        room[out[i]] -= lots[i]
    return out


def shard_documents(spark: SparkSession, docs: DataFrame, shards: int = 16) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot``.

    ``docs`` needs ``doc_id`` and ``text``.  ``size`` is the text's length in
    UTF-8 bytes plus one (a null text counts as empty), and shards are near
    equal in its sum.  ``slot`` counts the rows of a shard from 0 without gaps.
    Rows with equal texts share a shard, unless they have more bytes than a shard's
    fair share: only such a group is spread, over as many lots as it fills.
    There can be no more groups over the size of a lot than there are lots, so
    their list is broadcast.
    Tokens are estimated by the spaces between words.
    Repeated rows get slots of their own.  No rows give no rows.
    """
    text = F.coalesce("text", F.lit(""))
    told = written(spark, docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("copy"),
        F.monotonically_increasing_id().alias("place"),
        (F.length(text) - F.length(F.replace(text, F.lit(" "))) + 1).cast("bigint").alias("tokens")), "sizes")
    lots = shards * LOTS
    total = told.agg(F.sum("size")).first()[0] or 0
    volume = F.col("n") * F.col("size")
    large = (told.groupBy("copy", "size").agg(F.count("*").alias("n")).where(volume > total / lots)
             .select("copy", "size", (volume > total / shards).alias("split"),
                     F.ceil(volume / max(1, total // lots)).alias("parts")))
    # Rows are numbered part by part, also where all parts of a group make one lot.
    part = F.when(F.col("parts").isNull(), 0).otherwise(F.pmod(F.xxhash64("place"), F.col("parts")))
    own = F.xxhash64("copy", "size", F.when(F.col("split"), F.col("part")).otherwise(0))
    dealt = (told.join(F.broadcast(large), ["copy", "size"], "left").withColumn("part", part)
             .withColumn("lot", F.when(F.col("parts").isNull(), F.pmod(F.xxhash64("copy", "size"), F.lit(lots)))
                         .otherwise(own)))
    sums = dealt.groupBy("lot", "part").agg(F.sum("size"), F.sum("tokens"), F.count("*")).orderBy("lot", "part").collect()
    if not sums:
        return dealt.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.col("place").alias("slot"))
    names, lot_of = np.unique([r[0] for r in sums], return_inverse=True)
    sizes = np.zeros((len(names), 3))
    np.add.at(sizes, lot_of, np.array([r[2:] for r in sums], float))
    placed = place_lots(sizes, shards)[lot_of]
    taken = [0] * shards
    plan = []
    for row, shard in zip(sums, placed.tolist()):
        plan.append((row[0], row[1], shard, taken[shard]))
        taken[shard] += row[4]
    plan = F.broadcast(spark.createDataFrame(plan, "lot bigint, part bigint, shard int, base bigint"))
    order = Window.partitionBy("lot", "part").orderBy("doc_id", "place")
    return (dealt.withColumn("rank", F.row_number().over(order)).join(plan, ["lot", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("base") + F.col("rank") - 1).alias("slot")))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its shard, of 16 with near-equal bytes, and its slot there."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return shard_documents(spark, docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
