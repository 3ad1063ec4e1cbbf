"""Learned patterns: bar-volume anomalies and confirmation-time regression."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from satflow.operators import bars as B
from satflow.operators import correlate as C


def volume_anomaly_alerts(typed: DataFrame, width: str = "10 seconds",
                          lookback_s: int = 3600, min_history: int = 30,
                          threshold: float = 3.0) -> DataFrame:
    """Bars whose count or total input departs from the trailing baseline.

    The baseline of a bar is the mean and standard deviation of log(1 + n)
    and log(1 + total) over the non-empty bars of the preceding
    ``lookback_s`` seconds; an infinite total is flagged but no part of later
    baselines.  A bar is flagged when either robustly scaled deviation exceeds
    ``threshold`` and the baseline holds at least ``min_history`` bars.  Time is cut
    into chunks of ``lookback_s``, each with a copy of the bars of the one before,
    so no task needs all bars.
    """
    values = typed.select("ts", "seq", F.col("x.total_input").alias("v"))
    bars = B.tumbling_bars(values, "v", width).select(
        "window_start", "n", "total",
        F.log1p(F.col("n").cast("double")).alias("ln_n"),
        F.log1p(F.greatest(F.col("total"), F.lit(0.0))).alias("ln_t"),
        F.unix_seconds("window_start").alias("_s"))
    chunk = F.floor(F.col("_s") / lookback_s)
    bars = bars.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("_copy")).withColumn("_chunk", chunk + F.col("_copy"))
    past = Window.partitionBy("_chunk").orderBy("_s").rangeBetween(-lookback_s, -1)
    finite = F.when(F.col("ln_t") < float("inf"), F.col("ln_t"))
    base = bars.select(
        "*",
        F.count(F.lit(1)).over(past).alias("history"),
        F.avg("ln_n").over(past).alias("mean_n"), F.stddev_samp("ln_n").over(past).alias("sd_n"),
        F.avg(finite).over(past).alias("mean_t"), F.stddev_samp(finite).over(past).alias("sd_t")).where("_copy = 0")
    floor = F.lit(1e-6)
    z_n = (F.col("ln_n") - F.col("mean_n")) / F.greatest(F.col("sd_n"), floor)
    z_t = (F.col("ln_t") - F.col("mean_t")) / F.greatest(F.col("sd_t"), floor)
    scored = base.select(
        "window_start", "n", "total",
        F.expm1("mean_n").alias("expected_n"), F.expm1("mean_t").alias("expected_total"),
        z_n.alias("z_n"), z_t.alias("z_total"), "history")
    flagged = scored.filter((F.col("history") >= min_history)
                            & ((F.abs("z_n") > threshold) | (F.abs("z_total") > threshold)))
    reason = F.concat_ws(",", F.when(F.abs("z_n") > threshold, F.lit("count")),
                         F.when(F.abs("z_total") > threshold, F.lit("total_input")))
    return flagged.select("window_start", "n", "total", "expected_n", "expected_total",
                          "z_n", "z_total", reason.alias("reason"))


def confirmation_features(typed: DataFrame, members: DataFrame) -> DataFrame:
    """Per transaction index placed in a block after its first sighting:
    wait time, fee rate, size and the pool size at the last full hour."""
    first = (typed.filter(F.col("x.tx_index").isNotNull())
             .groupBy(F.col("x.tx_index").alias("tx_index"))
             .agg(F.min("ts").alias("seen_ts"),
                  F.min_by(F.struct("x.fees", "x.size"), "seq").alias("_r")))
    placed = (members.filter(F.col("tx_index").isNotNull())
              .groupBy("tx_index").agg(F.min("ts").alias("member_ts")))
    pool = C.unconfirmed_pool_snapshot(typed, members).select(
        F.unix_seconds("snapshot_ts").alias("_hour"), F.col("n_tx").alias("pool_pending"))
    rate = F.try_divide(F.col("_r.fees") * F.lit(1e8), F.col("_r.size"))
    joined = (first.join(placed, "tx_index")
              .select("tx_index", "seen_ts", "member_ts",
                      (C.secs(F.col("member_ts")) - C.secs(F.col("seen_ts"))).alias("wait_s"),
                      rate.alias("fee_rate"), F.col("_r.size").alias("size"),
                      (F.floor(F.unix_seconds("seen_ts") / 3600) * 3600).alias("_hour"))
              .filter((F.col("wait_s") > 0) & (F.col("size") > 0)
                      & F.col("fee_rate").isNotNull() & ~F.isnan("fee_rate")))
    return (joined.join(pool, "_hour", "left").drop("_hour")
            .fillna(0, ["pool_pending"]))


def confirmation_time_model(typed: DataFrame, members: DataFrame,
                            test_slices: int = 1, slices: int = 4) -> DataFrame:
    """Fit log wait time on fee rate, size and pool size; predict every row.

    Transactions are held out by a hash of their index (``test_slices`` of
    ``slices``, ``split = 'test'``) to measure accuracy.  A split by time
    would test only on the end of the span, where every confirmed wait is
    short because later confirmations fall outside the data.
    """
    feats = confirmation_features(typed, members).select(
        "*",
        F.log1p(F.greatest(F.col("fee_rate"), F.lit(0.0))).alias("f_rate"),
        F.log1p(F.col("size").cast("double")).alias("f_size"),
        F.log1p(F.col("pool_pending").cast("double")).alias("f_pool"),
        F.log1p(F.col("wait_s")).alias("label"))
    held_out = F.pmod(F.xxhash64("tx_index"), F.lit(slices)) < test_slices
    feats = feats.withColumn("split", F.when(held_out, "test").otherwise("train"))
    assembler = VectorAssembler(inputCols=["f_rate", "f_size", "f_pool"], outputCol="features")
    model = Pipeline(stages=[assembler, LinearRegression(regParam=0.01)]).fit(
        feats.filter(F.col("split") == "train"))
    scored = model.transform(feats)
    return scored.select("tx_index", "seen_ts", "member_ts", "wait_s", "fee_rate", "size",
                         "pool_pending", "split",
                         F.expm1("prediction").alias("predicted_wait_s"))
