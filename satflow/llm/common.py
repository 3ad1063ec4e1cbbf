"""Helpers the text operators share: words, written tables, safe casts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from satflow.session import run_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPACES = " \t\n\x0b\f\r"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept."""
    return F.translate(text, UPPER, UPPER.lower())


def split_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A column used several times inside higher-order functions would be
    evaluated again for every element; bound to a lambda variable it is not.
    """
    return F.transform(F.array(value), body)[0]


def written(spark: SparkSession, frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written to the shared folder and read back.

    Later steps read the files, so neither a lost executor nor a long plan
    makes Spark repeat the work.  The files stay until the folder's owner
    clears it.
    """
    path = run_dir(spark, job)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``key`` again, in pieces that never cut a group of equal keys."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and (cut or held[-1][key].iloc[-1] != keys[-1]):
            # The group that was open ends in this batch or ended before it.
            yield pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
            held = []
        elif cut:
            yield batch.iloc[:cut].reset_index(drop=True)
        held.append(batch.iloc[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)


def byte_views(texts: pa.Array) -> list[np.ndarray]:
    """The bytes of every text in an Arrow column without nulls, uncopied."""
    kind = np.int64 if pa.types.is_large_binary(texts.type) or pa.types.is_large_string(texts.type) else np.int32
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, kind)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    return [data[a:b] for a, b in zip(ends[:-1], ends[1:])]


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of about ``most`` bytes of ``column``, so that work on them stays small."""
    for batch in batches:
        begin = volume = 0
        for i, view in enumerate(byte_views(batch.column(column)), 1):
            volume += len(view)
            if volume >= most or i == len(batch):
                yield batch.slice(begin, i - begin)
                begin, volume = i, 0
