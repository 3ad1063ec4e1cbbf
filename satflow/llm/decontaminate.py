"""Benchmark items found in documents although words were changed, dropped or added.

Edit distance cannot be hashed, but Hamming distance can.  The CGK embedding
turns one into the other: a walker copies the word under it and then moves on
or stays, as a random bit for that step and word says.  Two walkers that use
the same bits fall back into step soon after an edit, so similar sequences get
copies that agree at most steps.  Hashes of a few sampled steps, repeated for
several walks, then bring similar windows together, and the edit distance of
each candidate is checked exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from satflow.llm.common import slices
from satflow.llm.licences import licence_words
from satflow.sources.tables import table_path

#: Independent walks, samples taken of each, and steps in a sample.
WALKS, SAMPLES, STEPS = 8, 4, 4
#: Words of benchmark text that one pass over the documents looks for.
PASS_WORDS = 2_000_000


def passage_words(text: str | None) -> list[bytes]:
    return licence_words((text or "").lower())


def window_size(length: int) -> int:
    """The window for an item of ``length`` words: at most a quarter shorter."""
    size = 1
    while max(size + 1, size * 5 // 4) <= length:
        size = max(size + 1, size * 5 // 4)
    return size


def edit_distance_within(item: list[bytes], words: list[bytes]) -> tuple[int, int]:
    """Fewest word edits between ``item`` and any part of ``words``, and where that part ends.

    One column of the distance table is held as bits of two numbers, one bit
    per word of the item, for the places where it rises and falls.
    """
    places: dict[bytes, int] = defaultdict(int)
    for i, word in enumerate(item):
        places[word] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best = (distance, 0)
    for end, word in enumerate(words, 1):
        same = places.get(word, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(same | down | rise) & full, rise & (same | down)
        best = min(best, (distance, end))
    return best


class PassageIndex:
    """Benchmark items as hashes of sampled walks over each of their windows."""

    def __init__(self, items: list[tuple[int, str]], tolerance: float, seed: int = 7):
        self.items = [(name, passage_words(text)) for name, text in items]
        self.items = [(name, words) for name, words in self.items if words]
        self.tolerance = tolerance
        self.number = {w: i + 1 for i, w in enumerate(sorted({w for _, ws in self.items for w in ws}))}
        self.pairs = np.unique([a * (len(self.number) + 1) + b for _, ws in self.items
                                for a, b in zip(self.numbers(ws), self.numbers(ws[1:]))] or [0])
        self.singles = np.unique([self.number[ws[0]] for _, ws in self.items if len(ws) == 1])
        longest = max((window_size(len(ws)) for _, ws in self.items), default=1)
        rng = np.random.default_rng(seed)
        self.moves = rng.integers(0, 2, (WALKS, 2 * longest, len(self.number) + 1), dtype=np.int8)
        self.mixers = rng.integers(1, 1 << 62, (SAMPLES, STEPS), dtype=np.int64) | 1
        self.steps, self.table = {}, {}
        by_size = defaultdict(list)
        for k, (_, words) in enumerate(self.items):
            by_size[window_size(len(words))].append(k)
        for size, members in sorted(by_size.items()):
            self.steps[size] = rng.integers(0, 2 * size, (WALKS, SAMPLES, STEPS))
            hashes, owners = [], []
            for k in members:
                ids = self.numbers(self.items[k][1])
                starts = np.arange(len(ids) - size + 1)
                hashes.append(self.signatures(ids, starts, size))
                owners += [(k, s) for s in starts.tolist()]
            found = np.concatenate(hashes, axis=1)
            self.table[size] = []
            for row in found:
                order = np.argsort(row, kind="stable")
                self.table[size].append((row[order], np.array(owners)[order]))

    def numbers(self, words: list[bytes]) -> np.ndarray:
        get = self.number.get
        return np.fromiter((get(w, 0) for w in words), np.int64, len(words))

    def signatures(self, ids: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        """A row per walk and sample, a column per window."""
        out = np.zeros((WALKS * SAMPLES, len(starts)), np.int64)
        padded = np.concatenate([ids, [0]])
        for walk in range(WALKS):
            at = starts.copy()
            for step in range(2 * size):
                word = padded[np.where(at < starts + size, at, len(ids))]
                for sample, k in np.argwhere(self.steps[size][walk] == step):
                    out[walk * SAMPLES + sample] += word * self.mixers[sample, k]
                at += self.moves[walk, step, word]
        return out

    def _starts(self, ids: np.ndarray, size: int, pairs: np.ndarray) -> np.ndarray:
        """Windows that share enough word pairs with the benchmark to be within reach.

        An edit breaks at most two pairs of neighbours, so a window with fewer
        known pairs than that leaves cannot match, and none is lost.  A window
        of one word has no pair; it must be an item itself.
        """
        if size == 1:
            return np.flatnonzero(np.isin(ids, self.singles))
        longest = max(size + 1, size * 5 // 4)
        least = size - 1 - 2 * int(self.tolerance * longest)
        return np.flatnonzero(pairs[size - 1:] - pairs[:len(pairs) - size + 1] >= max(least, 1))

    def find(self, texts: list[str | None]) -> list[tuple[int, int, int, int, int]]:
        """Text number, item, first and last word, and edits of every item found."""
        words = [passage_words(t) for t in texts]
        # A number that no item has stands between two texts.
        ids = np.concatenate([self.numbers([*ws, b""]) for ws in words])
        ends = np.cumsum([len(ws) + 1 for ws in words])
        known = np.isin(ids[:-1] * len(self.moves[0, 0]) + ids[1:], self.pairs) & (ids[:-1] > 0) & (ids[1:] > 0)
        pairs = np.concatenate([[0], np.cumsum(known)])
        near: dict[tuple[int, int], set[int]] = defaultdict(set)
        for size, rows in self.table.items():
            if len(ids) < size:
                continue
            starts = self._starts(ids, size, pairs)
            if not len(starts):
                continue
            owner = np.searchsorted(ends, starts, "right")
            for row, (hashes, owners) in zip(self.signatures(ids, starts, size), rows):
                low, high = np.searchsorted(hashes, row), np.searchsorted(hashes, row, "right")
                for i in np.flatnonzero(high > low).tolist():
                    text = int(owner[i])
                    begin = int(starts[i]) - int(ends[text]) + len(words[text]) + 1
                    for k, offset in owners[low[i]:high[i]].tolist():
                        near[text, k].add(begin - offset)
        out = []
        for (text, k), begins in near.items():
            name, item = self.items[k]
            reach = int(self.tolerance * len(item))
            done = -1
            for begin in sorted(begins):
                if begin <= done:
                    continue
                left = max(0, begin - reach)
                edits, end = edit_distance_within(item, words[text][left:begin + len(item) + 2 * reach])
                if edits <= reach:
                    out.append((text, name, max(0, left + end - len(item)), left + end - 1, edits))
                    done = left + end - 1
        return out


def find_passages(docs: DataFrame, benchmark: DataFrame, tolerance: float = 0.2) -> DataFrame:
    """``doc_id, item_id, first_word, last_word, edits`` of every item found.

    ``docs`` needs ``doc_id, text``, ``benchmark`` ``item_id, text``.  An item is
    found where at most ``tolerance`` of its words differ from a part of the
    text, letter case and punctuation aside.  Whole texts are searched, from
    every word.  Documents are read in place and never shuffled; a benchmark of
    over two million words is searched for in several passes, so what a task
    holds has a bound.  Null and empty texts hold nothing and empty items are
    never found; repeated rows are reported each.
    """
    return _search(docs.select("doc_id", "text"), benchmark, tolerance)


def _search(docs: DataFrame, benchmark: DataFrame, tolerance: float) -> DataFrame:
    """Every item found, with all columns of its document but ``text``."""
    benchmark = benchmark.select("item_id", "text").where("text IS NOT NULL").distinct()
    volume = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + volume // (6 * PASS_WORDS)
    others = [c for c in docs.columns if c != "text"]
    found_columns = ["item_id", "first_word", "last_word", "edits"]
    schema = StructType([docs.schema[c] for c in others])
    for c in found_columns:
        schema = schema.add(c, "long")

    def one_pass(number: int) -> DataFrame:
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        index = PassageIndex([tuple(r) for r in part.collect()], tolerance)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text", 1 << 20):
                if hits := index.find(batch.column("text").to_pylist()):
                    text, *found = zip(*hits)
                    yield pa.RecordBatch.from_arrays(
                        [*[batch.column(c).take(pa.array(text)) for c in others],
                         *[pa.array(c, pa.int64()) for c in found]], names=[*others, *found_columns])

        return docs.mapInArrow(search, schema)

    found = one_pass(0)
    for number in range(1, passes):
        found = found.union(one_pass(number))
    return found


def passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return find_passages(spark.read.parquet(table_path(tables_dir, "documents")),
                         spark.read.parquet(table_path(tables_dir, "benchmark")))


def without_passages(docs: DataFrame, benchmark: DataFrame, tolerance: float = 0.2) -> DataFrame:
    """``docs`` without those that hold a benchmark item.

    Rows are found again by their id, which may be null, and a hash of their
    text, so others that share the ``doc_id`` stay.
    """
    text_hash = F.xxhash64("text")
    found = (_search(docs.select("doc_id", "text", text_hash.alias("copy")), benchmark, tolerance)
             .select(F.col("doc_id").alias("found_id"), F.col("copy").alias("found_copy")).distinct())
    told = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), text_hash.alias("text_hash"))
    return told.join(found, told["id"].eqNullSafe(found["found_id"]) & (told["text_hash"] == found["found_copy"]),
                     "left_anti").select("row.*")
