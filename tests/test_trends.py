"""Bars, advance/decline and Wilder indicators."""

from __future__ import annotations

import math

from satflow.operators import bars as B

from helpers import assert_same_rows

# (second, value) records; the window starting at 30 is empty.
RECORDS = [(0, 10), (4, 12), (9.999, 11), (10, 11), (15, 14), (20, 13), (25, 9),
           (40, 10), (45, 15), (50, 16), (55, 12), (60, 12), (70, 8), (75, 13)]

# start, n, open, high, low, close, adv, dec, ad, rsi, +di, -di, dx, adx with period 3.
EXPECTED = [
    (0, 3, 10, 12, 10, 11, 1, 1, 0, None, None, None, None, None),
    (10, 2, 11, 14, 11, 14, 1, 0, 1, None, None, None, None, None),
    (20, 2, 13, 13, 9, 9, 0, 2, -1, None, None, None, None, None),
    (40, 2, 10, 15, 10, 15, 2, 0, 1, 64.285714, 28.571429, 14.285714, 33.333333, None),
    (50, 2, 16, 16, 12, 12, 1, 1, 1, 48.648649, 27.5, 10.0, 46.666667, None),
    (60, 1, 12, 12, 12, 12, 0, 0, 1, 48.648649, 27.5, 10.0, 46.666667, 42.222222),
    (70, 2, 8, 13, 8, 13, 1, 1, 1, 56.571429, 14.915254, 42.033898, 47.619048, 44.021164),
]


def _records(spark, shuffled=False):
    base = 1704067200
    rows = [(i, float(base + s), float(v)) for i, (s, v) in enumerate(RECORDS)]
    if shuffled:
        rows = rows[::-1]
    df = spark.createDataFrame(rows, "seq bigint, t double, v double")
    return df.selectExpr("timestamp_micros(CAST(round(t * 1000000) AS bigint)) AS ts", "seq", "v")


def test_window_fold_restarts_each_window(spark):
    s = B.scanned_bars(_records(spark), "v", "10 seconds").orderBy("window_start").collect()
    assert [(r.rises, r.falls) for r in s] == [(1, 1), (1, 0), (0, 1), (1, 0), (0, 1), (0, 0),
                                              (1, 0)]


def test_running_bars_end_at_bars(spark):
    run = B.running_bars(_records(spark), "v", "10 seconds").toPandas()
    bars = B.tumbling_bars(_records(spark), "v", "10 seconds").toPandas()
    last = run.sort_values("seq").groupby("window_start").tail(1).set_index("window_start")
    for _, b in bars.iterrows():
        r = last.loc[b.window_start]
        assert (r.n, r.open, r.high, r.low, r.close) == (b.n, b.open, b.high, b.low, b.close)
        assert math.isclose(r.total, b.total)


def _smooth_one_by_one(x, period, start):
    out = [None] * len(x)
    for k in range(start + period - 1, len(x)):
        out[k] = (sum(x[start:k + 1]) / period if k == start + period - 1
                  else (out[k - 1] * (period - 1) + x[k]) / period)
    return out


def test_plain_bars_need_no_sort(spark):
    plan = B.tumbling_bars(_records(spark), "v")._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan


def test_slices_keep_results(spark):
    import random
    rng = random.Random(7)
    base = 1704067200.0
    rows = []
    # A burst: most records fall in one second; the rest spread over a minute.
    for i in range(400):
        rows.append((i, base + 5 + rng.random(), float(rng.randint(1, 50))))
    for i in range(400, 460):
        rows.append((i, base + rng.random() * 60, float(rng.randint(1, 50))))
    rows.append((460, base + 5.5, 7.0))
    rows.append((461, base + 5.5, 9.0))  # same time as the row before: ties go by seq
    df = spark.createDataFrame(rows, "seq bigint, t double, v double").selectExpr(
        "timestamp_micros(CAST(round(t * 1000000) AS bigint)) AS ts", "seq", "v")
    slices = B._bucketed(df, "v", "10 seconds", None, "ts")
    hot_second = slices.filter("floor(unix_micros(ts) / 1000000) = 1704067205")
    assert hot_second.select("_b").distinct().count() > 1
    for fn in (B.scanned_bars, B.running_bars):
        whole = fn(df, "v", "10 seconds", bucket="10 seconds").toPandas()
        assert_same_rows(fn(df, "v", "10 seconds").toPandas(), whole)
