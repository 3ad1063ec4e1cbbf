"""The interval join against a plain double loop, and spread over cells of time."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from satflow.operators.intervals import interval_join
from satflow.plans import events as E

from helpers import assert_same_rows, duck, fetch

START = dt.datetime(1969, 12, 31, 23, 50)


def _rows(seed: int, n: int) -> list[tuple]:
    """Rows around 1970 with one busy key, null keys, null times and repeated rows."""
    rng = random.Random(seed)
    rows = [(rng.choice([1, 1, 1, 2, None]), rng.choice([None, *[START + dt.timedelta(seconds=rng.randrange(1800))] * 9]),
             rng.randrange(50)) for _ in range(n)]
    return rows + rows[:5]


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_pairs_equal_a_double_loop(spark, kind):
    left, right = _rows(1, 120), _rows(2, 120)
    schema = "k int, ts timestamp_ntz, v int"
    frames = [spark.createDataFrame(rows, schema).withColumn("ts", F.col("ts").cast(kind)) for rows in (left, right)]
    found = interval_join(*frames, [("k", "k")], "1 minute", "3 minutes",
                          lambda l, r: [l("k").alias("k"), l("v").alias("a"), r("v").alias("b")])
    low, high = dt.timedelta(minutes=-1), dt.timedelta(minutes=3)
    want = Counter((k, a, b) for k, t, a in left for j, u, b in right
                   if k is not None and k == j and t and u and low <= u - t <= high)
    assert Counter(map(tuple, found.collect())) == want


def test_bounds_belong_to_the_interval(spark):
    at = dt.datetime(2024, 1, 1)
    left = spark.createDataFrame([(1, at)], "k int, ts timestamp")
    ends = [dt.timedelta(seconds=s, microseconds=u) for s, u in ((-60, -1), (-60, 0), (60, 0), (60, 1))]
    right = spark.createDataFrame([(1, at + e, i) for i, e in enumerate(ends)], "k int, ts timestamp, i int")
    found = interval_join(left, right, [("k", "k")], "1 minute", "1 minute", lambda l, r: [r("i").alias("i")])
    assert sorted(r.i for r in found.collect()) == [1, 2]


def test_one_key_is_spread_over_cells(spark):
    plan = interval_join(*[spark.range(10).selectExpr("1 AS k", "timestamp_seconds(id * 600) AS ts")] * 2,
                         [("k", "k")], "5 minutes", "5 minutes", lambda l, r: [l("k").alias("k")])
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "_l_cell" in text and "NestedLoop" not in text and "Cartesian" not in text


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_purchase_errors(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same_rows(E.purchase_errors(spark, path), fetch(duck(path), E.PURCHASE_ERRORS_SQL))
