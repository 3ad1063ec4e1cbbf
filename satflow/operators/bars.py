"""Tumbling bars and ordered per-record scans over a time series.

A series is a set of records ``(series..., ts, order..., v)``.  Bars are
epoch-aligned, half-open tumbling windows.  Open and close follow the record
order (``ts`` then a caller-chosen unique tie-breaker such as ``seq``), so
results do not depend on how rows are stored or read.

Plain bars are one ``groupBy`` with a map-side partial aggregate.  Measures
that need the previous record (rises, falls, running values) cut each window
into slices: records are compared with ``lag`` inside their slice, slices are
chained inside their window, and windows inside chunks of the series.  Only
one row per chunk is chained over the whole series, so no task ever holds all
records of a window or all bars of a series.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from satflow.operators.chunks import CHUNK_BARS, join_chunks, with_chunks
from satflow.session import written

BAR_COLUMNS = ["n", "total", "open", "high", "low", "close"]


def window_seconds(width: str) -> int:
    """Seconds in a width such as '10 seconds', '1 minute' or '1 hour'."""
    amount, unit = width.split()
    unit = unit.rstrip("s").lower()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return int(amount) * scale


def clean_values(df: DataFrame, value: str) -> DataFrame:
    """Drop records whose value is NULL or NaN."""
    v = F.col(value)
    return df.filter(v.isNotNull() & ~F.isnan(v))


def _order_key(df: DataFrame, order: Sequence[str]) -> Column:
    """One value that sorts like the ``order`` columns, nulls first.

    A time and a whole number fit into one decimal, which a hash aggregate can
    hold; for a struct Spark would sort all records before aggregating them.
    """
    types = [df.schema[c].dataType for c in order]
    if len(types) == 2 and isinstance(types[0], T.TimestampType) and isinstance(types[1], T.IntegralType):
        # Steps of twice the range of a 64-bit number keep every tie-breaker within its time.
        micros = F.unix_micros(F.col(order[0])).cast("decimal(18,0)")
        rank = F.coalesce(F.col(order[1]).cast("bigint"), F.lit(-2**63))
        return micros * F.lit(Decimal(2 * 10**19)) + rank.cast("decimal(19,0)")
    return F.struct(*[F.col(c) for c in order])


def tumbling_bars(df: DataFrame, value: str, width: str = "10 seconds",
                  ts: str = "ts", order: Sequence[str] = ("ts", "seq"),
                  series: Sequence[str] = ()) -> DataFrame:
    """One row per (series, window) with count, sum, open, high, low, close."""
    recs = clean_values(df, value)
    key = _order_key(recs, order)
    v = F.col(value)
    return (recs
            .groupBy(*series, F.window(F.col(ts), width).alias("_w"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(v).alias("total"),
                 F.min_by(v, key).alias("open"),
                 F.max(v).alias("high"),
                 F.min(v).alias("low"),
                 F.max_by(v, key).alias("close"))
            .select(*series,
                    F.col("_w.start").alias("window_start"),
                    F.col("_w.end").alias("window_end"),
                    *BAR_COLUMNS))


# Slices per window: records are ordered within a slice, slices are chained.
SLICES = 100


def _bucketed(df: DataFrame, value: str, width: str, bucket: str | None, ts: str) -> DataFrame:
    """Records with their window (``_w``) and the number of their time slice (``_b``).

    Every window is cut into the same epoch-aligned slices (a hundredth of it
    unless ``bucket`` is given), however many records fall into each.
    """
    w_us = window_seconds(width) * 1_000_000
    b_us = window_seconds(bucket) * 1_000_000 if bucket else max(w_us // SLICES, 1)
    if w_us % b_us:
        raise ValueError(f"bucket {bucket!r} must divide window width {width!r}")
    micros = F.unix_micros(F.col(ts))
    # A record without a time lies in no window, as with ``window()``.
    return (clean_values(df, value).filter(F.col(ts).isNotNull())
            .withColumn("_b", F.floor(micros / F.lit(b_us)))
            .withColumn("_w", F.floor(micros / F.lit(w_us))))


def window_folds(df: DataFrame, value: str, width: str = "10 seconds",
                 ts: str = "ts", order: Sequence[str] = ("ts", "seq"),
                 series: Sequence[str] = (), bucket: str | None = None) -> DataFrame:
    """Bars with ``rises`` and ``falls`` between consecutive records of the same window."""
    recs = _bucketed(df, value, width, bucket, ts)
    v = F.col(value)
    key = _order_key(recs, order)
    in_slice = Window.partitionBy(*series, "_b").orderBy(*order)
    slices = (recs.withColumn("_prev", F.lag(v).over(in_slice))
              .groupBy(*series, "_w", "_b")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.sum(v).alias("total"),
                   F.min_by(v, key).alias("first"),
                   F.max_by(v, key).alias("last"),
                   F.max(v).alias("high"),
                   F.min(v).alias("low"),
                   F.count_if(v > F.col("_prev")).alias("rises"),
                   F.count_if(v < F.col("_prev")).alias("falls")))
    in_window = Window.partitionBy(*series, "_w").orderBy("_b")
    w_len = window_seconds(width)
    start = F.timestamp_seconds(F.col("_w") * F.lit(w_len))
    return (slices.withColumn("_prev", F.lag("last").over(in_window))
            .groupBy(*series, "_w")
            .agg(F.sum("n").alias("n"),
                 F.sum("total").alias("total"),
                 F.min_by("first", "_b").alias("open"),
                 F.max("high").alias("high"),
                 F.min("low").alias("low"),
                 F.max_by("last", "_b").alias("close"),
                 (F.sum("rises") + F.count_if(F.col("first") > F.col("_prev"))).alias("rises"),
                 (F.sum("falls") + F.count_if(F.col("first") < F.col("_prev"))).alias("falls"))
            .select(*series, start.alias("window_start"),
                    (start + F.expr(f"INTERVAL {w_len} SECONDS")).alias("window_end"),
                    *BAR_COLUMNS, "rises", "falls"))


def _step(now: str, before: str) -> Column:
    """1 after a rise, -1 after a fall, else 0 (also where nothing came before)."""
    return (F.when(F.col(now) > F.col(before), 1).when(F.col(now) < F.col(before), -1)
            .otherwise(0))


def scanned_bars(df: DataFrame, value: str, width: str = "10 seconds",
                 ts: str = "ts", order: Sequence[str] = ("ts", "seq"),
                 series: Sequence[str] = (), bucket: str | None = None,
                 chunk_bars: int = CHUNK_BARS, after: Row | None = None) -> DataFrame:
    """Bars plus advance/decline counts, from one ordered scan.

    ``advances``/``declines`` compare each record with the previous record of
    the whole series (across window edges); ``rises``/``falls`` only with the
    previous record of the same window.  ``ad_line`` is the running total of
    advances minus declines up to the window's end.  ``after`` is the last bar
    of an earlier stretch of the same, single series, to go on from.
    """
    bars = with_chunks(written(window_folds(df, value, width, ts, order, series, bucket), "bars"),
                       chunk_bars)
    inside = Window.partitionBy(*series, "_chunk").orderBy("window_start")
    along = Window.partitionBy(*series).orderBy("_chunk")
    bars = bars.withColumn("_prev", F.lag("close").over(inside))
    ends = (bars.groupBy(*series, "_chunk")
            .agg(F.min_by("open", "window_start").alias("_open"),
                 F.max_by("close", "window_start").alias("_close"),
                 F.sum(F.col("rises") - F.col("falls") + _step("open", "_prev")).alias("_net"))
            .withColumn("_last", F.coalesce(F.lag("_close").over(along),
                                            F.lit(after and after["close"]).cast("double")))
            .withColumn("_net", F.col("_net") + _step("_open", "_last"))
            .withColumn("_line", F.sum("_net").over(along) - F.col("_net")
                        + F.lit(after["ad_line"] if after else 0))
            .select(*series, "_chunk", "_last", "_line"))
    joined = (join_chunks(bars, ends, series)
              .withColumn("_prev", F.coalesce("_prev", "_last"))
              .withColumn("_up", (_step("open", "_prev") > 0).cast("bigint"))
              .withColumn("_down", (_step("open", "_prev") < 0).cast("bigint"))
              .withColumn("advances", F.col("rises") + F.col("_up"))
              .withColumn("declines", F.col("falls") + F.col("_down")))
    line = F.col("_line") + F.sum(F.col("advances") - F.col("declines")).over(inside)
    return joined.select(*series, "window_start", "window_end", *BAR_COLUMNS,
                         "advances", "declines", line.alias("ad_line"), "rises", "falls")


def running_bars(df: DataFrame, value: str, width: str = "10 seconds",
                 ts: str = "ts", order: Sequence[str] = ("ts", "seq"),
                 series: Sequence[str] = (), bucket: str | None = None,
                 keep: Sequence[str] = ("seq",)) -> DataFrame:
    """Per record, its window's count, sum, open, high, low and close so far.

    In-bucket running values come from a row frame over the bucket; the
    contribution of the window's earlier buckets comes from the bucket
    summaries and is joined back on ``(series, bucket)``.
    """
    recs = _bucketed(df, value, width, bucket, ts)
    v = F.col(value)
    key = _order_key(recs, order)
    upto = Window.partitionBy(*series, "_b").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = recs.select(
        *series, *keep, "_b", "_w", v.alias("_v"),
        F.count(F.lit(1)).over(upto).alias("_n"),
        F.sum(v).over(upto).alias("_t"),
        F.max(v).over(upto).alias("_hi"),
        F.min(v).over(upto).alias("_lo"),
        F.first(v).over(upto).alias("_first"))
    summary = (recs.groupBy(*series, "_b")
               .agg(F.first("_w").alias("_w"),
                    F.count(F.lit(1)).alias("n"),
                    F.sum(v).alias("total"),
                    F.min_by(v, key).alias("first"),
                    F.max(v).alias("high"),
                    F.min(v).alias("low")))
    before = Window.partitionBy(*series, "_w").orderBy("_b").rowsBetween(
        Window.unboundedPreceding, -1)
    opening = Window.partitionBy(*series, "_w").orderBy("_b").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    prefix = summary.select(
        *series, "_b",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_pn"),
        F.sum("total").over(before).alias("_pt"),
        F.max("high").over(before).alias("_phi"),
        F.min("low").over(before).alias("_plo"),
        F.first("first").over(opening).alias("_open"))
    cond = [running[c].eqNullSafe(prefix[c]) for c in series] + [running["_b"] == prefix["_b"]]
    joined = running.join(prefix, cond, "inner")
    w_len = window_seconds(width)
    return joined.select(
        *[running[c] for c in series], *keep,
        F.timestamp_seconds(running["_w"] * F.lit(w_len)).alias("window_start"),
        (F.col("_pn") + F.col("_n")).alias("n"),
        (F.coalesce(F.col("_pt"), F.lit(0.0)) + F.col("_t")).alias("total"),
        F.col("_open").alias("open"),
        F.greatest(F.col("_phi"), F.col("_hi")).alias("high"),
        F.least(F.col("_plo"), F.col("_lo")).alias("low"),
        F.col("_v").alias("close"))
