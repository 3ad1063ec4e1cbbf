"""A caller's ordered fold: the same whatever the slices, and equal to a plain loop."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from satflow.operators.folds import ordered_fold
from satflow.plans import events as E

from helpers import assert_same_rows, duck, fetch


@pytest.mark.parametrize("slices, stretch", [(1, 4096), (16, 4096), (7, 3), (1, 1)])
def test_parts_make_no_difference(spark, slices, stretch):
    """Joining letters in order is neither commutative nor the same for other cuts."""
    rng = random.Random(3)
    start = dt.datetime(1969, 12, 31, 23, 59)
    rows = [(rng.choice(["a", None]), start + dt.timedelta(seconds=rng.randrange(180)), i, rng.choice("xyz"))
            for i in range(200)] + [("a", None, 1, "x")]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "k string, ts timestamp, i int, letter string")
    found = ordered_fold(frame, ["k"], "1 minute", ["ts", "i"], F.struct(F.lit("").alias("text")),
                         step=lambda s, r: F.struct(F.concat(s["text"], r["letter"]).alias("text")),
                         combine=lambda a, b: F.struct(F.concat(a["text"], b["text"]).alias("text")),
                         slices=slices, stretch=stretch)
    want: dict = {}
    for k, ts, _, letter in sorted((r for r in rows if r[1]), key=lambda r: r[1:3]):
        at = (k, ts.replace(second=0))
        want[at] = want.get(at, "") + letter
    assert {(r.k, r.window_start): r.text for r in found.collect()} == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_user_funnel_weeks(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same_rows(E.user_funnel_weeks(spark, path), fetch(duck(path), E.USER_FUNNEL_WEEKS_SQL))


def test_later_means_strictly_later(spark, scratch):
    """Made-up events: a click at the time of the view does not count, one a second later does."""
    at = dt.datetime(2024, 1, 4)
    rows = [(1, at, 7, "click", 0.0, None), (2, at, 7, "view", 0.0, None), (3, at, 7, "purchase", 0.0, None),
            (4, at + dt.timedelta(seconds=1), 7, "click", 0.0, None), (4, at + dt.timedelta(seconds=1), 7, "purchase", 0.0, None)]
    spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string") \
        .write.parquet(f"{scratch}/events.parquet")
    row, = E.user_funnel_weeks(spark, scratch).collect()
    assert (row.n_events, row.n_steps, row.click_ts.second, row.purchase_ts) == (5, 2, 1, None)
