"""Jobs that route typed transactions into size bands and raise alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satflow.operators import bars as B
from satflow.operators import routing as R
from satflow.plans.duck import nan_safe
from satflow.session import run_dir
from satflow.sources.sinks import write_by_band, write_by_route
from satflow.sources.tables import read_events, read_tx_typed


def route_by_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each typed record routed to its band's destination (six in all), read back.

    NULL and NaN totals are dropped; the records are read with the fixed
    record schema.
    """
    return routed_sink(spark, tables_dir)


def route_by_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record in the destination of its shape: minted, consolidation, payout, sweep or payment."""
    routes = R.shape_routes()
    path = f"{run_dir(spark, 'route_by_shape')}/routes"
    routed = R.route_records(read_tx_typed(spark, tables_dir), routes).select("seq", "ts", "key", "route")
    write_by_route(routed, path, "route", routes)
    return spark.read.schema(routed.schema).parquet(path)


def threshold_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An alert per record in band 5 (ALERT_high) or 6 (ALERT_very_high)."""
    return R.threshold_alerts(read_tx_typed(spark, tables_dir))


def band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, total input and fees per size band."""
    return R.band_summary(read_tx_typed(spark, tables_dir))


def alert_rate_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts and their value per ten-second window and severity."""
    return R.alert_rate_windows(read_tx_typed(spark, tables_dir))


def events_route_by_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size bands and severities applied to the shared events table."""
    routed = R.route_by_value(read_events(spark, tables_dir), "value")
    return routed.select("event_id", "ts", "event_type", "value", "category", "severity")


def band_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-second bars of total input per size band."""
    routed = R.route_by_size(read_tx_typed(spark, tables_dir)).select(
        "category", "ts", "seq", F.col("total_input").alias("v"))
    bars = B.tumbling_bars(routed, "v", series=["category"])
    return bars.select("category", "window_start", *B.BAR_COLUMNS)


# DuckDB statements of the routing jobs over the stored tables.
_BAND_CASE = """CASE WHEN {v} < 1 THEN 1 WHEN {v} < 10 THEN 2 WHEN {v} < 50 THEN 3
     WHEN {v} < 100 THEN 4 WHEN {v} < 1000 THEN 5 ELSE 6 END"""

ROUTE_BY_SIZE_SQL = nan_safe(f"""
SELECT seq, ts, key, x.total_input AS total_input,
       {_BAND_CASE.format(v='x.total_input')} AS category
FROM tx_typed WHERE x.total_input IS NOT NULL AND NOT isnan(x.total_input)
""")

ROUTE_BY_SHAPE_SQL = """
WITH s AS (SELECT seq, ts, key, coalesce(len(x.inputs), 0) AS i, coalesce(len(x.out), 0) AS o FROM tx_typed)
SELECT * FROM (
  SELECT seq, ts, key, CASE WHEN i = 0 THEN 'minted' WHEN i >= 10 AND o <= 2 THEN 'consolidation'
                            WHEN o >= 10 THEN 'payout' WHEN o = 1 THEN 'sweep' WHEN o = 2 THEN 'payment' END AS route
  FROM s)
WHERE route IS NOT NULL
"""

BAND_SUMMARY_SQL = nan_safe(f"""
SELECT category, count(*) AS n, sum(total_input) AS total_input, sum(fees) AS fees
FROM (SELECT x.total_input AS total_input, x.fees AS fees,
             {_BAND_CASE.format(v='x.total_input')} AS category
      FROM tx_typed WHERE x.total_input IS NOT NULL AND NOT isnan(x.total_input))
GROUP BY category
""")

ALERT_RATE_WINDOWS_SQL = nan_safe(f"""
SELECT time_bucket(INTERVAL 10 SECOND, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       CASE category WHEN 5 THEN 'ALERT_high' ELSE 'ALERT_very_high' END AS severity,
       count(*) AS n, sum(total_input) AS total_input
FROM (SELECT ts, x.total_input AS total_input,
             {_BAND_CASE.format(v='x.total_input')} AS category
      FROM tx_typed WHERE x.total_input IS NOT NULL AND NOT isnan(x.total_input))
WHERE category >= 5
GROUP BY 1, 2
""")

EVENTS_ROUTE_BY_VALUE_SQL = nan_safe(f"""
SELECT event_id, ts, event_type, value, {_BAND_CASE.format(v='value')} AS category,
       CASE WHEN value >= 1000 THEN 'ALERT_very_high'
            WHEN value >= 100 THEN 'ALERT_high' END AS severity
FROM events WHERE value IS NOT NULL AND NOT isnan(value)
""")

BAND_BARS_SQL = nan_safe(f"""
WITH r AS (
  SELECT {_BAND_CASE.format(v='x.total_input')} AS category, ts, seq, x.total_input AS v
  FROM tx_typed WHERE x.total_input IS NOT NULL AND NOT isnan(x.total_input))
SELECT category,
       time_bucket(INTERVAL 10 SECOND, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       count(*) AS n, sum(v) AS total, arg_min(v, (ts, seq)) AS open, max(v) AS high,
       min(v) AS low, arg_max(v, (ts, seq)) AS close
FROM r GROUP BY 1, 2
""")


def routed_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed records written to one destination per band, read back whole."""
    path = f"{run_dir(spark, 'routed_sink')}/bands"
    write_by_band(R.routed_rows(read_tx_typed(spark, tables_dir)), path)
    return spark.read.parquet(path).select(
        "seq", "ts", "key", "total_input", F.col("category").cast("int").alias("category"))
