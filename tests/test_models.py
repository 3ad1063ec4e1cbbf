"""Anomaly alerts and the confirmation-time model."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from satflow.operators import bars as B
from satflow.operators import models as M
from satflow.plans import models as P
from satflow.sources.tables import read_block_members, read_tx_typed


def test_anomaly_scores_match_pandas(spark, sf001):
    typed = read_tx_typed(spark, sf001)
    bars = B.tumbling_bars(typed.select("ts", "seq", typed["x.total_input"].alias("v")),
                           "v").toPandas().sort_values("window_start")
    secs = bars.window_start.astype("int64") // 10**9 if bars.window_start.dtype.kind == "M" \
        else bars.window_start.map(lambda t: int(t.timestamp()))
    ln_n = np.log1p(bars.n.astype(float).to_numpy())
    ln_t = np.log1p(np.maximum(bars.total.astype(float).to_numpy(), 0.0))
    s = secs.to_numpy()
    flagged = set()
    for i in range(len(bars)):
        past = (s >= s[i] - 3600) & (s <= s[i] - 1)
        if past.sum() < 30:
            continue
        z_n = (ln_n[i] - ln_n[past].mean()) / max(ln_n[past].std(ddof=1), 1e-6)
        z_t = (ln_t[i] - ln_t[past].mean()) / max(ln_t[past].std(ddof=1), 1e-6)
        if abs(z_n) > 3 or abs(z_t) > 3:
            flagged.add(int(s[i]))
    got = {int(r.window_start.timestamp()) for r in P.volume_anomaly_alerts(spark, sf001).collect()}
    assert got == flagged


def test_confirmation_model_beats_the_mean_on_held_out_rows(spark, data_root):
    for sf in ("sf0.01", "sf0.1"):
        rows = P.confirmation_time_model(spark, f"{data_root}/{sf}").toPandas()
        train, test = rows[rows.split == "train"], rows[rows.split == "test"]
        assert len(test) > 0 and len(train) > 2 * len(test)
        y = np.log1p(test.wait_s.astype(float))
        model = np.sqrt(((y - np.log1p(test.predicted_wait_s.astype(float))) ** 2).mean())
        mean = np.sqrt(((y - np.log1p(train.wait_s.astype(float)).mean()) ** 2).mean())
        assert model <= mean


def test_confirmation_model_split_and_waits(spark, sf001):
    rows = P.confirmation_time_model(spark, sf001).toPandas()
    assert set(rows.split) == {"train", "test"}
    assert np.isfinite(rows.predicted_wait_s.astype(float)).all()
    assert (rows.predicted_wait_s.astype(float) > 0).all()
    typed = read_tx_typed(spark, sf001).select("ts", "x.tx_index").toPandas()
    members = read_block_members(spark, sf001).toPandas()
    seen = typed.groupby("tx_index").ts.min()
    placed = members.groupby("tx_index").ts.min()
    for _, r in rows.head(50).iterrows():
        want = (placed[r.tx_index] - seen[r.tx_index]).total_seconds()
        assert math.isclose(r.wait_s, want, abs_tol=1e-6)


def test_an_infinite_amount_raises_no_other_alerts(spark, sf001):
    typed = read_tx_typed(spark, sf001)
    before = {r.window_start for r in M.volume_anomaly_alerts(typed).collect()}
    middle = typed.agg(F.percentile_approx("seq", 0.5)).first()[0]
    x = F.when(F.col("seq") == middle, F.col("x").withField("total_input", F.lit(float("inf")))).otherwise(F.col("x"))
    after = {r.window_start for r in M.volume_anomaly_alerts(typed.withColumn("x", x)).collect()}
    # The bar itself is new, and its neighbours lose one value of their baseline.
    assert len(after ^ before) <= 3
