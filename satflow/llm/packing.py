"""Token sequences packed to the brim by minimum bin slack.

Documents are cut into full windows and one remaining piece.  The remaining
pieces are then combined so that each window is filled as closely as the
lengths allow.  Only the number of pieces of each length matters for that, so
the plan is made from at most as many counts as a window has tokens, however
many documents there are, and each piece looks up its place by its length and
its rank among pieces of that length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from satflow.llm.common import slices, written
from satflow.llm.transducer import transducer
from satflow.sources.tables import table_path

#: Parts into which the pieces of one length are dealt while they are ranked.
PARTS = 64


@lru_cache(maxsize=1)
def encoder(path: str) -> Callable[[list[str | None]], list[bytes]]:
    """Turns texts into little-endian 32-bit ids; a process keeps it from task to task.

    A tokenizer that can't be compiled encodes whole texts with its own library.
    """
    try:
        return transducer(path).ids
    except ValueError:
        from tokenizers import Tokenizer
        plain = Tokenizer.from_file(path)

    def encode(texts: list[str | None]) -> list[bytes]:
        found = plain.encode_batch([t or "" for t in texts], add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    return encode


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int, with_ids: bool) -> DataFrame:
    """Pieces ``doc_id, start, length, ids_crc32, doc_tokens`` and, if wanted, ``ids``."""
    schema = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    schema += ", ids binary" if with_ids else ""

    names = [c.split(" ")[0] for c in schema.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in slices(batches, "text", 1 << 20):
            rows = []
            for row, ids in enumerate(encode(batch.column("text").to_pylist())):
                ids += end
                for start in range(0, len(ids), 4 * window):
                    piece = ids[start:start + 4 * window]
                    rows.append((row, start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, piece))
            row, *numbers, pieces = zip(*rows)
            columns = [batch.column("doc_id").take(pa.array(row)), *[pa.array(n, pa.int64()) for n in numbers]]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(pieces, pa.binary())] * with_ids, names=names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def fullest_mix(lengths: list[int], counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length together come closest to ``room``.

    Bit ``s`` of a number says whether sum ``s`` can be reached; adding a length
    shifts all sums at once.  The numbers after each length are kept, and going
    back through them tells how many pieces of it the best sum needs.
    """
    mask = (1 << (room + 1)) - 1
    reached, steps = 1, []
    for length in lengths:
        left = min(counts[length], room // length)
        if not left:
            continue
        steps.append((length, reached))
        part = 1
        while left:
            part = min(part, left)
            reached |= (reached << (length * part)) & mask
            left -= part
            part *= 2
        if reached >> room & 1:
            break
    total, mix = reached.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            mix[length] = mix.get(length, 0) + 1
            total -= length
    return mix


def plan_windows(counts: dict[int, int], window: int) -> list[tuple[int, int, int, int, int]]:
    """``length, first rank, end rank, sequence, offset`` for runs of equal pieces.

    Each window starts with the longest piece left and takes the mix that
    leaves the least slack.  The same mix is used as often as the counts allow,
    so every step uses up a length and the plan stays as short as the window.
    """
    left = {length: n for length, n in counts.items() if n}
    order = sorted(left, reverse=True)
    ranks = dict.fromkeys(left, 0)
    plan, sequence = [], 0
    while order:
        first = order[0]
        left[first] -= 1
        mix = fullest_mix(order, left, window - first)
        left[first] += 1
        mix[first] = mix.get(first, 0) + 1
        times = min(left[length] // n for length, n in mix.items())
        offset = 0
        for length, n in mix.items():
            for _ in range(n):
                plan.append((length, ranks[length], ranks[length] + times, sequence, offset))
                ranks[length] += times
                offset += length
            left[length] -= n * times
        sequence += times
        order = [length for length in order if left[length]]
    return plan


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int = 1,
                   window: int = 2048, with_ids: bool = False) -> DataFrame:
    """One row per piece, with its ``sequence_id`` and ``offset`` there.

    ``docs`` needs ``doc_id`` and ``text``; ``tokenizer`` is the path of a
    tokenizer file that every executor can read.  A document is its token ids,
    followed by ``end_id``; a null or empty text is the end id alone.  ``start``
    and ``length`` say which of its ``doc_tokens`` ids a piece holds,
    ``ids_crc32`` is the checksum of the ids as little-endian 32-bit numbers,
    and ``with_ids`` adds them in that form.  Sequences hold at most ``window``
    ids without gaps; what is missing at the end is padding.  Repeated rows are
    packed each.  No rows give no pieces.
    """
    pieces = cut_documents(docs, tokenizer, end_id, window, with_ids)
    pieces = written(spark, pieces.withColumn("place", F.monotonically_increasing_id()), "pieces")
    part = F.pmod(F.xxhash64("place"), F.lit(PARTS))
    sizes = pieces.groupBy("length", part.alias("part")).agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(
        plan_windows(counts, window),
        "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, offset bigint")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    nth = F.row_number().over(Window.partitionBy("length", "part").orderBy("place")) - 1
    ranked = (pieces.withColumn("part", part).withColumn("nth", nth)
              .join(F.broadcast(bases), ["length", "part"]).withColumn("rank", F.col("base") + F.col("nth")))
    placed = ranked.join(F.broadcast(plan), "length").where("rank >= first_rank AND rank < end_rank")
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset",
        *(["ids"] if with_ids else []))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens."""
    return pack_documents(spark, spark.read.parquet(table_path(tables_dir, "documents")), default_tokenizer())


def default_tokenizer() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
