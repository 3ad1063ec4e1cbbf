"""Importance resampling: texts drawn in proportion to how much they resemble a target.

Two generative models over hashed n-grams are counted, one of the wanted texts
and one of all texts.  The ratio of their probabilities is a text's importance
weight.  Gumbel noise added to the log weights turns "the k largest" into a
sample without replacement that follows the weights.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from satflow.llm.common import written
from satflow.sources.tables import table_path

BUCKETS = 1 << 18
#: Imagined occurrences of each word and of each word pair, against chance.
FLOOR = {1: 3.0, 2: 30.0}
#: Words per passage.  Half of a text's weight comes from all its words, half from its least likely passage.
PASSAGE = 32
#: Typical standard deviation of the log weights of the passages of one good text.
SPREAD = 1.2
#: Bins per unit of a draw, from the first count to the last.
FINENESS = (100, 100_000, 100_000_000)
#: Labelled texts, at most, that the target model is counted from.
MOST_LABELLED = 20_000
TOKEN = re.compile(r"\w+|[^\w\s]+")


def gram_buckets(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and of the word pairs of ``text``, in order."""
    words = [w.encode("utf-8", "replace") for w in TOKEN.findall((text or "").lower())]
    ones = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    # Pairs combine the hashes of their words; an odd factor keeps their order apart.
    twos = (ones[:-1] * 0x9E3779B1 + ones[1:]) >> 7 if len(ones) > 1 else ones[:0]
    half = BUCKETS // 2
    return ones % half, half + twos % half


def count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Bucket counts of one task's texts: in all, and in those marked ``wanted``."""
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text, wanted in zip(batch["text"], batch["wanted"]):
            for grams in gram_buckets(text):
                counts = np.bincount(grams) if len(grams) > BUCKETS else None
                if counts is None:
                    np.add.at(raw, grams, 1)
                    if wanted:
                        np.add.at(target, grams, 1)
                else:
                    raw[:len(counts)] += counts
                    target[:len(counts)] += counts * bool(wanted)
    used = np.flatnonzero(raw)
    yield pd.DataFrame({"bucket": used, "raw": raw[used], "target": target[used]})


def log_ratios(model: pd.DataFrame) -> np.ndarray:
    """Log of target over raw probability for every bucket.

    Raw counts are scaled to the size of the target, so a bucket that neither
    model has seen often stays near zero.
    """
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[model["bucket"]], target[model["bucket"]] = model["raw"], model["target"]
    out = np.zeros(BUCKETS, np.float32)
    for size, part in ((1, slice(0, BUCKETS // 2)), (2, slice(BUCKETS // 2, BUCKETS))):
        expected = raw[part] * (target[part].sum() / max(raw[part].sum(), 1))
        out[part] = np.log((target[part] + FLOOR[size]) / (expected + FLOOR[size]))
    return out


def text_weight(text: str | None, ratios: np.ndarray) -> float:
    """Log weight of a text, for a passage's worth of words; zero for a text without words.

    It is the mean of two values: the log ratio per word over the whole text,
    and that of the least likely passage, which shows a short harmful part of a
    long text.  Among many equally good passages the least likely one is lower
    by chance, by about the root of twice the log of their number, in standard
    deviations; that is added back, so that length alone does not lower a weight.
    """
    ones, twos = gram_buckets(text)
    if not len(ones):
        return 0.0
    value = ratios[ones].astype(float)
    value[1:] += ratios[twos]
    total = np.concatenate([[0.0], np.cumsum(value)])
    width = min(PASSAGE, len(ones))
    worst = (total[width:] - total[:-width]).min() + SPREAD * np.sqrt(2 * np.log(max(len(ones) / PASSAGE, 1)))
    return float((total[-1] * width / len(ones) + worst) / 2)


def weigh(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id, copy, log_weight`` of every document; ``copy`` is a hash of its text.

    ``wanted`` lists the ``doc_id`` of example texts and must be small enough
    to broadcast.  The model counts all documents; each task adds up its own,
    so the shuffle moves one row per task and bucket.
    """
    marked = docs.select("doc_id", "text").join(
        F.broadcast(wanted.select("doc_id", F.lit(True).alias("wanted"))), "doc_id", "left")
    model = (marked.select("text", F.coalesce("wanted", F.lit(False)).alias("wanted"))
             .mapInPandas(count_grams, "bucket bigint, raw bigint, target bigint")
             .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")))
    ratios = log_ratios(model.toPandas())

    def weights(texts: pd.Series) -> pd.Series:
        return pd.Series([text_weight(t, ratios) for t in texts], dtype=float)

    return docs.select("doc_id", F.xxhash64("text").alias("copy"),
                       F.pandas_udf(weights, "double")("text").alias("log_weight"))


def resample(spark: SparkSession, docs: DataFrame, wanted: DataFrame, share: float,
             sharpness: float = 4.0) -> DataFrame:
    """One row per document: ``doc_id, log_weight, draw, kept``.

    ``kept`` marks exactly ``share`` of all rows, rounded: those with the
    largest ``draw``, which is ``sharpness`` times the log weight plus Gumbel
    noise.  A higher sharpness follows the weights more closely.  The noise is
    a hash of the row's id and text, so the same rows give the same sample in
    whatever order and partitions they come; rows equal in both draw alike.  Null and empty texts weigh zero.  No examples leave all weights
    zero and the sample uniform; no rows give no rows.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "copy"), 11) + 0.5) / float(1 << 53)
    drawn = written(spark, weigh(docs, wanted).withColumn(
        "draw", F.col("log_weight") * sharpness - F.log(-F.log(uniform))), "draws")
    left = round(share * drawn.count())
    # Draws are counted in bins, and those of the bin that holds the cut in ever finer ones; only the last is sorted.
    near = drawn
    for fine in FINENESS:
        bins = (near.groupBy(F.floor(F.col("draw") * fine).alias("bin"))
                .agg(F.count("*").alias("n"), F.min("draw").alias("low"), F.max("draw").alias("high"))
                .orderBy(F.desc("bin")).collect())
        cut = None
        for row in bins:
            if left < row["n"]:
                cut = row
                break
            left -= row["n"]
        if cut is None:
            return drawn.select("doc_id", "log_weight", "draw", F.lit(True).alias("kept"))
        near = drawn.where(F.col("draw").between(cut["low"], cut["high"]))
    tied = near.withColumn("nth", F.row_number().over(Window.orderBy(F.desc("draw"), "doc_id", "copy")))
    return (drawn.where(~F.col("draw").between(cut["low"], cut["high"]))
            .select("doc_id", "log_weight", "draw", (F.col("draw") > cut["high"]).alias("kept"))
            .union(tied.select("doc_id", "log_weight", "draw", (F.col("nth") <= left).alias("kept"))))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, with those kept that resemble texts labelled good and harmless.

    As many are kept as the labels lead one to expect.
    """
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where("doc_id IS NOT NULL")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    share = labels.agg(F.avg(F.when(good, 1.0).otherwise(0.0))).first()[0]
    wanted = (labels.where(good).select("doc_id").distinct()
              .orderBy(F.xxhash64("doc_id")).limit(MOST_LABELLED))
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return resample(spark, docs, wanted, 1.0 if share is None else share)
