"""Streaming jobs run to completion over the stored tables.

Each function starts its stream job on the stored table with an
``availableNow`` trigger, in a fresh folder under the shared checkpoint
folder, then starts it a second time on the same checkpoint (a restart that
must add nothing), and reads the destinations back as one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satflow.plans import trends as TR
from satflow.session import run_dir
from satflow.sources.sinks import ensure_band_destinations
from satflow.sources.tables import stream_table
from satflow.streaming import jobs as S


# Columns of the bar destinations.
BAR_OUTPUT = ["window_start", "window_end", "n", "total", "open", "high", "low", "close"]


def _twice(start) -> None:
    """Run a job to the end of its input, then restart it from its checkpoint."""
    for _ in range(2):
        query = start()
        query.awaitTermination()


def raw_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed landed verbatim in an append-only table, read back."""
    base = run_dir(spark, "raw_landing")
    _twice(lambda: S.land_raw(stream_table(spark, tables_dir, "tx_feed"),
                              f"{base}/landed", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/landed").select("seq", "ts", "value")


def stream_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All band destinations of the streaming router, read back as one table."""
    base = run_dir(spark, "stream_route")
    _twice(lambda: S.route_stream(stream_table(spark, tables_dir, "tx_typed"),
                                  f"{base}/bands", f"{base}/checkpoint"))
    ensure_band_destinations(spark, f"{base}/bands", S.ROUTED_SCHEMA)
    return spark.read.parquet(f"{base}/bands").select(
        "seq", "ts", "key", "total_input", F.col("category").cast("int").alias("category"))


def _run_alerts(spark: SparkSession, tables_dir: str) -> str:
    base = run_dir(spark, "stream_alerts")
    _twice(lambda: S.alert_stream(stream_table(spark, tables_dir, "tx_typed"),
                                  f"{base}/alerts", f"{base}/logs", f"{base}/checkpoint"))
    return base


def stream_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts raised by the streaming job, each once, read back."""
    base = _run_alerts(spark, tables_dir)
    return spark.read.parquet(f"{base}/alerts").select(
        "seq", "key", "total_input", "severity", "message")


def alert_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert texts read back from the per-severity logs."""
    base = _run_alerts(spark, tables_dir)
    return S.read_alert_log(spark, f"{base}/logs")


def stream_band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running per-band summary after the whole stream."""
    base = run_dir(spark, "stream_band_summary")
    _twice(lambda: S.band_summary_stream(stream_table(spark, tables_dir, "tx_typed"),
                                         f"{base}/summary", f"{base}/checkpoint"))
    return S.latest_summary(spark.read.parquet(f"{base}/summary"))


def stream_block_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership rows exploded from the block stream, read back."""
    base = run_dir(spark, "stream_block_membership")
    _twice(lambda: S.membership_stream(stream_table(spark, tables_dir, "blocks"),
                                       f"{base}/members", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/members").select(
        "block_seq", "pos", "block_hash", "tx_index", "ts")


def stream_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of every bar emitted by the updating bar stream (one day late)."""
    base = run_dir(spark, "stream_bars")
    _twice(lambda: S.bars_stream(stream_table(spark, tables_dir, "tx_typed"),
                                 f"{base}/bars", f"{base}/checkpoint", lateness="1 day"))
    return S.latest_bars(spark.read.parquet(f"{base}/bars")).select(*BAR_OUTPUT)


def trend_sinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend table and chart series written to four destinations, read back.

    The same batch is written twice, as a retried batch would be; each
    destination still holds every window once.
    """
    base = run_dir(spark, "trend_sinks")
    trend = TR.trend_record(spark, tables_dir)
    for _ in range(2):
        S.write_trend_sinks(trend, base, 0)
    rows = spark.read.parquet(f"{base}/trend").select(
        F.lit("trend").alias("dest"), "window_start", "n",
        F.lit(None).cast("string").alias("value"))
    for dest in ("AD", "RSI", "ADX"):
        rows = rows.unionByName(spark.read.parquet(f"{base}/{dest}").select(
            F.lit(dest).alias("dest"), "window_start", F.lit(None).cast("bigint").alias("n"),
            "value"))
    return rows


def stream_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The block correlation run as chained stream-stream joins, read back."""
    base = run_dir(spark, "stream_correlation")
    _twice(lambda: S.correlation_stream(
        stream_table(spark, tables_dir, "block_members"),
        stream_table(spark, tables_dir, "tx_typed"),
        stream_table(spark, tables_dir, "blocks"),
        f"{base}/joined", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/joined")


def stream_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records from the continuous normalization job, read back."""
    base = run_dir(spark, "stream_normalize")
    _twice(lambda: S.normalize_stream(stream_table(spark, tables_dir, "tx_feed"),
                                      f"{base}/outcomes", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/outcomes/outcome=typed").select(
        "seq", "ts", "key", "op", "x")
