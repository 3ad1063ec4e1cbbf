"""The whole chain from raw messages to trends as one job that can be repeated safely.

A run writes all its destinations into a folder of its own and then one run
record, which names that folder and counts every message by the hour.  Only
what a run record names is in force.  A run that broke off is therefore
invisible as a whole, and a run over input that has been done already finds
its record and writes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from satflow.functions.bands import size_band
from satflow.operators import normalize as N
from satflow.operators import routing as R
from satflow.plans.trends import trend_table
from satflow.session import run_dir
from satflow.sources.sinks import write_by_band
from satflow.sources.tables import read_tx_feed
from satflow.streaming.jobs import start_alert_logs, write_alert_log, write_trend_sinks

COUNTS = ["n_landed", "n_messages", "n_typed", "n_quarantined", "n_routed", "n_alerts", "n_bars"]
REPORT = ["hour_start", *COUNTS, "total_input", "fees"]
RUN_RECORD = ("input string, folder string, hour_start timestamp, " + ", ".join(f"{c} bigint" for c in COUNTS)
              + ", total_input double, fees double")


def input_mark(feed: DataFrame) -> str:
    """The same text for the same messages, however they are stored; copies count."""
    marks = [F.sum(F.xxhash64(F.lit(salt), "seq", "ts", "value").cast("decimal(38,0)")) for salt in (1, 2)]
    return "-".join(str(v or 0) for v in feed.agg(F.count("*"), *marks).first())


def _hourly(rows: DataFrame, time: str, **measures: Column) -> DataFrame:
    """``measures`` per hour, and 0 for everything else that a run record counts."""
    sums = rows.groupBy(F.date_trunc("hour", time).alias("hour_start")).agg(
        *[m.alias(name) for name, m in measures.items()])
    return sums.select("hour_start", *[F.col(c) if c in measures else F.lit(0).alias(c) for c in REPORT[1:]])


def _write_destinations(feed: DataFrame, out: str) -> DataFrame:
    """Everything that one run writes; returns the counts per hour."""
    spark = feed.sparkSession
    feed.select("seq", "ts", "value").write.parquet(f"{out}/landed")
    landed = spark.read.parquet(f"{out}/landed")
    typed_dir, quarantine_dir = N.write_outcomes(landed, f"{out}/outcomes")
    typed = N.read_typed_outcome(spark, typed_dir)
    write_by_band(R.routed_rows(typed), f"{out}/bands")
    alerts = R.threshold_alerts(typed)
    start_alert_logs(spark, f"{out}/alerts")
    write_alert_log(alerts, f"{out}/alerts", "0")
    write_trend_sinks(trend_table(typed.select("ts", "seq", F.col("x.total_input").alias("v"))), out, 0)
    one, amount = F.count("*"), F.col("x.total_input")
    band = size_band(amount)
    hours = [
        _hourly(landed, "ts", n_landed=one),
        _hourly(landed.groupBy("seq").agg(F.min("ts").alias("ts")), "ts", n_messages=one),
        # Records without a band are typed but not routed.
        _hourly(typed, "ts", n_typed=one, n_routed=F.count(band), n_alerts=F.count_if(band >= 5),
                total_input=F.sum(F.when(band.isNotNull(), amount)),
                fees=F.sum(F.when(band.isNotNull(), F.col("x.fees")))),
        _hourly(N.read_quarantine_outcome(spark, quarantine_dir), "ts", n_quarantined=one),
        _hourly(spark.read.parquet(f"{out}/trend"), "window_start", n_bars=one)]
    rows = hours[0]
    for more in hours[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy("hour_start").agg(*[F.sum(c).alias(c) for c in REPORT[1:]])


def run_record(spark: SparkSession, base: str, mark: str) -> DataFrame:
    """The record of the run in force for this input; no rows if there is none yet.

    Should two runs over the same input have ended side by side, one of them counts.
    """
    spark.createDataFrame([], RUN_RECORD).write.mode("ignore").parquet(f"{base}/runs/none")
    found = (spark.read.schema(RUN_RECORD).option("recursiveFileLookup", "true").parquet(f"{base}/runs")
             .where(F.col("input") == mark))
    first: Row = found.agg(F.min("folder")).first()
    return found.where(F.col("folder") == F.lit(first[0]))


def process_feed(feed: DataFrame, base: str) -> DataFrame:
    """Land, normalize, route, alert and detect trends; returns the run record by the hour.

    Destinations, in the ``folder`` that the record names: ``landed``, ``outcomes`` (typed
    records and quarantine), ``bands`` (six), ``alerts`` (a log per severity), ``trend``,
    ``AD``, ``RSI`` and ``ADX``.  Calling it again with the same messages changes nothing.
    """
    spark, mark = feed.sparkSession, input_mark(feed)
    if run_record(spark, base, mark).isEmpty():
        name = uuid.uuid4().hex
        folder = f"{base}/work/{name}"
        (_write_destinations(feed, folder).select(F.lit(mark).alias("input"), F.lit(folder).alias("folder"), *REPORT)
         .coalesce(1).write.parquet(f"{base}/runs/{name}"))
    return run_record(spark, base, mark)


def feed_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the feed accounted for by the hour, after the whole chain has run twice."""
    base, feed = run_dir(spark, "feed_end_to_end"), read_tx_feed(spark, tables_dir)
    process_feed(feed, base)
    return process_feed(feed, base).select(*REPORT)
