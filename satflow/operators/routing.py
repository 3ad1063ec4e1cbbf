"""Routing of records by conditions or size bands, and threshold alerts.

All of these are narrow projections over the typed records, except the
summaries, which aggregate with a map-side partial step before the shuffle
(six bands, so the final shuffle carries at most six rows per task).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from satflow.functions.bands import alert_message, severity, size_band


def first_route(routes: Mapping[str, Column]) -> Column:
    """The name of the first condition that holds, in the caller's order; null if none does."""
    found = None
    for name, holds in routes.items():
        found = F.when(holds, F.lit(name)) if found is None else found.when(holds, F.lit(name))
    return F.lit(None).cast("string") if found is None else found


def route_records(records: DataFrame, routes: Mapping[str, Column], column: str = "route") -> DataFrame:
    """Records with the route they take in ``column``; those that meet no condition are dropped.

    Works on tables and streams.  ``routes`` also names the destinations, see
    :func:`satflow.sources.sinks.write_by_route`.
    """
    return records.withColumn(column, first_route(routes)).filter(F.col(column).isNotNull())


def shape_routes(inputs: Column | str = "x.inputs", outputs: Column | str = "x.out") -> dict[str, Column]:
    """Conditions on how many inputs and outputs a transaction has; a null list has none."""
    i, o = F.greatest(F.size(inputs), F.lit(0)), F.greatest(F.size(outputs), F.lit(0))
    return {
        "minted": i == 0,
        "consolidation": (i >= 10) & (o <= 2),
        "payout": o >= 10,
        "sweep": o == 1,
        "payment": o == 2,
    }


def route_by_size(typed: DataFrame, value: str | Column = "x.total_input") -> DataFrame:
    """Typed records with their band; NULL and NaN amounts are dropped.

    Returns seq, ts, key, total_input and category, plus ``x`` and ``op`` so
    that writers can publish whole records.
    """
    v = F.col(value) if isinstance(value, str) else value
    return (typed
            .withColumn("total_input", v)
            .withColumn("category", size_band(F.col("total_input")))
            .filter(F.col("category").isNotNull()))


def routed_rows(typed: DataFrame) -> DataFrame:
    return route_by_size(typed).select("seq", "ts", "key", "total_input", "category")


def record_text(routed: DataFrame) -> Column:
    """The whole record rendered as JSON, as the alert text embeds it."""
    cols = [c for c in ("key", "op", "x") if c in routed.columns]
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def threshold_alerts(typed: DataFrame) -> DataFrame:
    """One alert per record in band 5 or 6; the record keeps its band."""
    routed = route_by_size(typed).filter(F.col("category") >= 5)
    sev = severity(F.col("category"))
    return routed.select(
        "seq", "key", "total_input",
        sev.alias("severity"),
        alert_message(sev, F.col("key"), record_text(routed)).alias("message"),
    )


def band_summary(typed: DataFrame) -> DataFrame:
    """Records, total input and fees per band (NULL fees skipped)."""
    return (route_by_size(typed)
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum("total_input").alias("total_input"),
                 F.sum("x.fees").alias("fees")))


def alert_rate_windows(typed: DataFrame, width: str = "10 seconds") -> DataFrame:
    """Alerts and their value per epoch-aligned window and severity."""
    alerts = route_by_size(typed).filter(F.col("category") >= 5)
    return (alerts
            .groupBy(F.window("ts", width).alias("w"),
                     severity(F.col("category")).alias("severity"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("total_input").alias("total_input"))
            .select(F.col("w.start").alias("window_start"), "severity", "n", "total_input"))


def route_by_value(df: DataFrame, value: str = "value") -> DataFrame:
    """Bands and severities applied to any table with a numeric column."""
    band = size_band(F.col(value))
    return (df.withColumn("category", band)
            .filter(F.col("category").isNotNull())
            .withColumn("severity", severity(F.col("category"))))
