"""Hard negatives: rows of other labels that score nearly as well as an anchor's positives.

Every row keeps its length and its angles to a few reference directions.  By the
triangle inequality for angles these give an interval for the cosine between an
anchor and any row, and times both lengths an interval for their score.  Rows
lie in blocks of similar angles, and a block is scored only for anchors whose
window of wanted scores overlaps its interval.  Scores are whole numbers, so
the result does not depend on rounding.

The anchors are a fixed share of all rows.  They are copied to each tile of
rows, so that both sides meet in tasks of bounded size, and only the few best
rows of a tile go on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from satflow.llm.common import written

#: Rows in a tile at most, and tiles that are made of few rows already.
TILE_ROWS, LEAST_TILES = 300_000, 24
#: Reference directions.
DIRECTIONS = 8
#: Rows, and anchors, that are scored at a time.
BLOCK, ANCHORS = 2048, 1024

ROW = "vec_id bigint, label bigint, vector array<bigint>, size double, angles array<double>"


def matrix(lists: pa.ChunkedArray | pa.Array, width: int = 0) -> np.ndarray:
    """A row per list; shorter lists are filled up with zeros."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), max(width, int(lengths.max(initial=0)))), lists.type.value_type.to_pandas_dtype())
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows, at most the largest 64-bit number."""
    a, b = (np.pad(m, ((0, 0), (0, max(a.shape[1], b.shape[1]) - m.shape[1]))) for m in (a, b))
    x, y = a.astype(float), b.astype(float)
    # No sum on the way is larger than the product of both lengths.
    if np.sqrt((x * x).sum(1).max(initial=0) * (y * y).sum(1).max(initial=0)) < 2**52:
        return (x @ y.T).astype(np.int64)
    limit = 2**62
    return np.clip(a.astype(object) @ b.astype(object).T, -limit, limit).astype(np.int64)


def firsts(group: np.ndarray, score: np.ndarray, vec_id: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores in each group; smaller ids win ties."""
    order = np.lexsort((vec_id, -score, group))
    ranked = group[order]
    start = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])[:len(ranked)])
    nth = np.arange(len(ranked)) - np.repeat(start, np.diff(np.append(start, len(ranked))))
    return order[nth < most]


def best_of_label(rows: pa.Table, anchors: pa.Table, most: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``anchor place, row place, score`` of each anchor's best rows of its own label."""
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    vectors = matrix(rows["vector"])
    own, own_label, wanted = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), matrix(anchors["vector"])
    for label in np.intersect1d(labels, own_label):
        mine, among = np.flatnonzero(own_label == label), np.flatnonzero(labels == label)
        for at in range(0, len(mine), ANCHORS):
            part = mine[at:at + ANCHORS]
            for begin in range(0, len(among), BLOCK):
                block = among[begin:begin + BLOCK]
                s = scores(wanted[part], vectors[block])
                s[own[part][:, None] == ids[block]] = np.iinfo(np.int64).min
                least = np.partition(s, max(0, len(block) - most), axis=1)[:, max(0, len(block) - most)]
                a, b = np.nonzero((s >= least[:, None]) & (s > np.iinfo(np.int64).min))
                keep = firsts(a, s[a, b], ids[block][b], most)
                yield part[a[keep]], block[b[keep]], s[a[keep], b[keep]]


def overlapping(size: np.ndarray, angles: np.ndarray, low: np.ndarray, high: np.ndarray,
                sizes: np.ndarray, around: np.ndarray) -> np.ndarray:
    """Anchors (``size, angles``) for which a block may hold a score from ``low`` to ``high``.

    ``sizes`` and ``around`` are the lengths and angles of the rows in the block.
    """
    first, last = around.min(0), around.max(0)
    apart = np.maximum(np.maximum(first - angles, angles - last), 0).max(1)
    sums = angles + last
    far = np.minimum(np.where(angles + first > np.pi, 2 * np.pi - angles - first, np.minimum(sums, np.pi)), np.pi).min(1)
    ends = np.array([sizes.min(), sizes.max()])[:, None]
    most, least = (ends * size * np.cos(apart)).max(0), (ends * size * np.cos(far)).min(0)
    # Wider by far more than what rounding can do to the angles and lengths.
    slack = 1 + 1e-6 * size * sizes.max()
    return (most + slack >= low) & (least - slack <= high)


def near_misses(rows: pa.Table, anchors: pa.Table, most: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``anchor place, positive's number, row place, score`` of the best rows inside each window."""
    angles = matrix(rows["angles"])
    order = np.argsort(angles[:, 0], kind="stable") if angles.size else np.arange(len(rows))
    ids, labels, sizes = (rows[c].to_numpy() for c in ("vec_id", "label", "size"))
    vectors, wanted = matrix(rows["vector"]), matrix(anchors["vector"])
    own_label, own_size, own_angles = anchors["label"].to_numpy(), anchors["size"].to_numpy(), matrix(anchors["angles"])
    known = np.diff(anchors["scores"].combine_chunks().offsets.to_numpy())
    limits = matrix(anchors["scores"])
    there = np.arange(limits.shape[1]) < known[:, None]
    high = np.where(there, limits, np.iinfo(np.int64).min).max(1)
    low = 0.8 * np.where(there, limits, np.iinfo(np.int64).max).min(1)
    for begin in range(0, len(order), BLOCK):
        block = order[begin:begin + BLOCK]
        near = np.flatnonzero((high >= 0) & overlapping(own_size, own_angles, low, high, sizes[block], angles[block]))
        for at in range(0, len(near), ANCHORS):
            part = near[at:at + ANCHORS]
            s = scores(wanted[part], vectors[block])
            other = own_label[part][:, None] != labels[block]
            for i in range(limits.shape[1]):
                top = limits[part, i][:, None]
                fits = other & (s <= top) & (s >= top - top // 5) & there[part, i][:, None]
                least = np.where(fits, s, np.iinfo(np.int64).min)
                least = np.partition(least, max(0, len(block) - most), axis=1)[:, max(0, len(block) - most)]
                a, b = np.nonzero(fits & (s >= least[:, None]))
                keep = firsts(a, s[a, b], ids[block][b], most)
                yield part[a[keep]], np.full(len(keep), i), block[b[keep]], s[a[keep], b[keep]]


def _measured(rows: DataFrame, directions: np.ndarray) -> DataFrame:
    """Rows with their length and their angles to the reference directions."""
    lengths = np.maximum(np.sqrt((directions * directions).sum(1)), 1e-300)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column("vector"), directions.shape[1]).astype(float)
            size = np.sqrt((vectors * vectors).sum(1))
            part = vectors[:, :directions.shape[1]] @ directions.T / lengths / np.maximum(size, 1e-300)[:, None]
            angles = np.arccos(np.clip(part, -1, 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(size), pa.array(list(angles), pa.list_(pa.float64()))],
                [*batch.schema.names, "size", "angles"])

    return rows.mapInArrow(measure, ROW)


def _ranked(found: DataFrame, by: list[str], most: int) -> DataFrame:
    """The first ``most`` rows of each group, with their ``rank``."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(spark: SparkSession, rows: DataFrame, anchor_every: int = 100, positives: int = 5,
                   negatives: int = 5) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` needs ``vec_id``, ``label`` (a whole number) and ``embedding``.  Each number x of an embedding
    counts as the whole number floor(256 x), and a score is an inner product of
    those.  Anchors are the rows whose id is divisible by ``anchor_every``.  Their
    positives are the best rows of the same label, and the negatives of a
    positive are the best rows of other labels that score from 80 to 100 % of
    what it does; ties go to smaller ids.

    Rows with a null id, label or embedding, or with a null, infinite or NaN number
    in it, take no part.  Of rows that share an id, the one with the smallest label and
    embedding counts.  Shorter embeddings are filled up with zeros.  No rows give no rows.
    """
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & good)
             .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
             .agg(F.min(F.struct(F.col("label").cast("bigint").alias("label"), vector.alias("vector"))).alias("r"))
             .select("vec_id", "r.*"))
    clean = written(spark, clean, "vectors")
    some = [r[0] for r in clean.orderBy(F.xxhash64("vec_id"), "vec_id").limit(DIRECTIONS).select("vector").collect()]
    directions = matrix(pa.array(some, pa.list_(pa.int64()))).astype(float)
    tiles = max(LEAST_TILES, -(-clean.count() // TILE_ROWS))
    table = written(spark, _measured(clean, directions), "vectors")
    tiled = table.withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).cast("int"))
    anchors = table.where(F.col("vec_id") % anchor_every == 0)

    def everywhere(few: DataFrame) -> DataFrame:
        # New names for the columns, which the rows they meet have as well.
        return few.select(*[F.col(c).alias(f"own_{c}") for c in few.columns],
                          F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile")).withColumnsRenamed(
            {f"own_{c}": c for c in few.columns})

    def same(those: pa.Table, own: pa.Table) -> pa.Table:
        parts = list(best_of_label(those, own, positives)) if len(own) and len(those) else []
        a, b, s = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, int),) * 3
        keep = firsts(a, s, those["vec_id"].to_numpy()[b], positives)
        return pa.table({"anchor_id": own["vec_id"].take(a[keep]), "vec_id": those["vec_id"].take(b[keep]), "score": s[keep]})

    def other(those: pa.Table, own: pa.Table) -> pa.Table:
        parts = list(near_misses(those, own, negatives)) if len(own) and len(those) else []
        a, i, b, s = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, int),) * 4
        keep = firsts(a * positives + i, s, those["vec_id"].to_numpy()[b], negatives)
        return pa.table({"anchor_id": own["vec_id"].take(a[keep]), "place": i[keep],
                         "vec_id": those["vec_id"].take(b[keep]), "score": s[keep]})

    best = tiled.groupBy("tile").cogroup(everywhere(anchors).groupBy("tile")).applyInArrow(
        same, "anchor_id bigint, vec_id bigint, score bigint")
    chosen = written(spark, _ranked(best, ["anchor_id"], positives).groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "score", "vec_id"))).alias("best")), "positives")
    asked = anchors.join(chosen, F.col("vec_id") == F.col("anchor_id")).select(
        *anchors.columns, F.col("best.score").alias("scores"))
    missed = tiled.groupBy("tile").cogroup(everywhere(asked).groupBy("tile")).applyInArrow(
        other, "anchor_id bigint, place bigint, vec_id bigint, score bigint")
    of = chosen.select("anchor_id", F.posexplode("best").alias("place", "p"))
    return _ranked(missed, ["anchor_id", "place"], negatives).join(of, ["anchor_id", "place"]).select(
        "anchor_id", F.col("p.vec_id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("p.score").alias("positive_score"), F.col("score").alias("negative_score"))
