"""Structured Streaming jobs over landed tables.

Every job takes a streaming DataFrame, an output folder and a checkpoint
folder, and returns the started query.  File sinks are exactly-once with
their checkpoint.  ``foreachBatch`` sinks write each micro-batch into a
folder named by its batch id in overwrite mode, so a batch replayed after a
failure replaces its own output instead of adding to it; readers then see
every batch exactly once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from satflow.functions.bands import SEVERITY
from satflow.operators import bars as B
from satflow.operators import correlate as C
from satflow.operators import indicators as I
from satflow.operators import normalize as N
from satflow.operators import routing as R
from satflow.operators.intervals import interval_join
from satflow.sources.sinks import BANDS, ensure_destinations

# Separator between alert texts in the severity logs; alert texts contain
# newlines themselves, so a line-based log could not be split back.
ALERT_SEPARATOR = "\u001e"


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _batch_dir(base: str, batch_id: int) -> str:
    return f"{base}/batch={batch_id}"


def land_raw(feed: DataFrame, table_dir: str, checkpoint: str,
             trigger: dict | None = None) -> StreamingQuery:
    """Append every feed message verbatim to an append-only Parquet table."""
    writer = feed.select("seq", "ts", "value").writeStream.format("parquet").option(
        "path", table_dir).outputMode("append")
    return _start(writer, checkpoint, trigger)


# Columns of routed records.
ROUTED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.StringType()), T.StructField("total_input", T.DoubleType()),
    T.StructField("category", T.IntegerType())])


def fan_out_stream(routed: DataFrame, column: str, routes: Iterable[str | int], out_dir: str,
                   checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream's records to the destination of their route (``column=route``).

    ``routes`` are all that there can be; each has its folder from the start.
    """
    ensure_destinations(routed.sparkSession, out_dir, routed.schema, column, routes)
    writer = (routed.writeStream.format("parquet").option("path", out_dir)
              .partitionBy(column).outputMode("append"))
    return _start(writer, checkpoint, trigger)


def route_stream(typed: DataFrame, out_dir: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Route records into one destination folder per band (``category=N``)."""
    return fan_out_stream(R.routed_rows(typed), "category", BANDS, out_dir, checkpoint, trigger)


def _echo_partition(rows) -> None:
    """Print each alert of one partition on the console of the task running it."""
    for row in rows:
        print(row[0], flush=True)


def start_alert_logs(spark: SparkSession, log_dir: str) -> None:
    """Create the log of every severity that has none yet."""
    nothing = spark.createDataFrame([], "message string")
    for severity in SEVERITY.values():
        nothing.write.mode("ignore").text(f"{log_dir}/severity={severity}/batch=none")


def write_alert_log(alerts: DataFrame, log_dir: str, batch: str) -> None:
    """Add the texts of ``alerts`` to the log of their severity, in a folder of the batch's own."""
    (alerts.select("severity", F.lit(batch).alias("batch"), "message").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("severity", "batch")
     .option("lineSep", ALERT_SEPARATOR).text(log_dir))


def alert_stream(typed: DataFrame, alerts_dir: str, log_dir: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Raise alerts, append them to one text log per severity, echo them.

    ``alerts_dir`` keeps the alert rows; ``log_dir/severity=S`` is the log of
    one severity, to which each batch adds a folder of its own.  Both logs
    exist from the start, also while there is nothing to report.  Every alert is
    echoed to the console by the task that holds it, so the echo is whole without
    passing alerts through the driver.
    """
    alerts = R.threshold_alerts(typed)
    start_alert_logs(typed.sparkSession, log_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.write.mode("overwrite").parquet(_batch_dir(alerts_dir, batch_id))
        write_alert_log(batch, log_dir, str(batch_id))
        echo = batch.select(F.concat(F.when(F.col("severity") == "ALERT_high", "1) ")
                                     .otherwise("2) "), F.col("message")).alias("alert"))
        echo.foreachPartition(_echo_partition)
        batch.unpersist()

    return _start(alerts.writeStream.foreachBatch(write_batch), checkpoint, trigger)


def read_alert_log(spark, log_dir: str) -> DataFrame:
    """Read the severity logs back: one row per alert text."""
    return (spark.read.schema("value string, severity string, batch string")
            .option("lineSep", ALERT_SEPARATOR).text(log_dir)
            .select("severity", F.col("value").alias("message")))


def band_summary_stream(typed: DataFrame, out_dir: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep one running row per band: every batch writes the whole summary under its id.

    Nothing is replaced, so readers (see :func:`latest_summary`) find a whole table at any time.
    """
    summary = R.band_summary(typed)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(_batch_dir(out_dir, batch_id))

    writer = summary.writeStream.outputMode("complete").foreachBatch(write_batch)
    return _start(writer, checkpoint, trigger)


def latest_summary(versions: DataFrame) -> DataFrame:
    """The band summary as the last batch left it."""
    last = F.struct("n", "total_input", "fees")
    return versions.groupBy("category").agg(F.max_by(last, "batch_id").alias("s")).select("category", "s.*")


def membership_stream(blocks: DataFrame, out_dir: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Explode block announcements into membership rows as blocks arrive."""
    writer = (C.block_membership(blocks).writeStream.format("parquet")
              .option("path", out_dir).outputMode("append"))
    return _start(writer, checkpoint, trigger)


def _stream_bars(typed: DataFrame, lateness: str, width: str) -> DataFrame:
    values = typed.select("ts", "seq", F.col("x.total_input").alias("v"))
    return B.tumbling_bars(values.withWatermark("ts", lateness), "v", width)


def bars_stream(typed: DataFrame, out_dir: str, checkpoint: str, lateness: str = "1 day",
                width: str = "10 seconds", trigger: dict | None = None) -> StreamingQuery:
    """Bars kept current: every batch writes the bars it changed, with its id.

    The watermark after each micro-batch is the latest event time seen less
    ``lateness``.  A record is dropped as late when its window ended before
    the watermark that was in force when the previous micro-batch ran (Spark
    treats rows as late one batch behind the watermark it uses to evict state).
    The latest version of a window is the one with the highest batch id (see
    :func:`latest_bars`).
    """
    bars = _stream_bars(typed, lateness, width)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            _batch_dir(out_dir, batch_id))

    writer = bars.writeStream.outputMode("update").foreachBatch(write_batch)
    return _start(writer, checkpoint, trigger)


def latest_bars(versions: DataFrame) -> DataFrame:
    """The last emitted version of each window."""
    latest = versions.groupBy("window_start").agg(
        F.max_by(F.struct(*[c for c in versions.columns if c not in ("batch", "batch_id")]),
                 "batch_id").alias("b"))
    return latest.select("b.*")


def closed_bars_stream(typed: DataFrame, out_dir: str, checkpoint: str,
                       lateness: str = "10 minutes", width: str = "10 seconds",
                       trigger: dict | None = None) -> StreamingQuery:
    """Each bar once, when the watermark closes its window (append mode)."""
    bars = _stream_bars(typed, lateness, width)
    writer = (bars.writeStream.format("parquet").option("path", out_dir)
              .outputMode("append"))
    return _start(writer, checkpoint, trigger)


def write_trend_sinks(trend: DataFrame, base: str, batch_id: int) -> None:
    """Write one trend aggregate to its four destinations, idempotently per batch.

    The trend table goes to ``base/trend/batch=<id>`` in overwrite mode.  The AD, RSI
    and ADX series are made from what was written there, so the aggregate is
    computed once and a lost executor costs no more than a read.
    """
    table = f"{base}/trend/batch={batch_id}"
    trend.write.mode("overwrite").parquet(table)
    chart = I.chart_series(trend.sparkSession.read.schema(trend.schema).parquet(table))
    for dest in ("AD", "RSI", "ADX"):
        (chart.filter(F.col("indicator") == dest).drop("indicator")
         .write.mode("overwrite").parquet(f"{base}/{dest}/batch={batch_id}"))


def correlation_stream(members: DataFrame, typed: DataFrame, blocks: DataFrame,
                       out_dir: str, checkpoint: str, lateness: str = "1 day",
                       width: str = C.JOIN_WINDOW, trigger: dict | None = None) -> StreamingQuery:
    """The chained block correlation as stream-stream joins (append mode).

    Every input is watermarked on its record time so join state is dropped
    once no later record can match.  The second join is anchored on the
    later of the first join's two times, which is not a watermarked column;
    blocks are therefore joined on the watermarked membership time with a
    band wide enough to contain every match (membership time less ``width``
    to membership time plus twice ``width``), and the exact bound is applied
    as a filter on the joined rows.  Output rows equal the batch correlation.
    """
    first = interval_join(
        typed.withWatermark("ts", lateness), members.withWatermark("ts", lateness),
        [("x.tx_index", "tx_index")], width, width,
        # One event-time column per stream: membership time stays the event
        # time, the transaction time is carried as a plain value.
        lambda t, m: [m("seq").alias("member_seq"), m("block_hash").alias("block_hash"),
                      m("ts").alias("member_ts"), t("seq").alias("tx_seq"),
                      F.timestamp_micros(F.unix_micros(t("ts"))).alias("tx_ts"),
                      t("x").alias("xtx"), t("x.tx_index").alias("tx_index")])
    wide = f"{2 * B.window_seconds(width)} seconds"
    kept = ["block_hash", "tx_seq", "member_seq", "tx_index", "tx_ts", "member_ts", "xtx"]
    joined = interval_join(
        first, blocks.withWatermark("ts", lateness), [("block_hash", "block_hash")], width, wide,
        lambda f, b: [*[f(c).alias(c) for c in kept], b("seq").alias("block_seq"),
                      b("ts").alias("block_ts"), b("x_block").alias("xblock")],
        times=("member_ts", "ts"))
    d = F.expr(f"INTERVAL {width}")
    later = F.greatest("member_ts", "tx_ts")
    exact = joined.filter((F.col("block_ts") >= later - d) & (F.col("block_ts") <= later + d))
    out = exact.select("block_hash", F.lit(C.CORRELATION_TAG).alias("tag"), "tx_seq",
                       "member_seq", "block_seq", "tx_index", "tx_ts", "member_ts", "block_ts",
                       "xtx", "xblock")
    writer = out.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    return _start(writer, checkpoint, trigger)


def normalize_stream(feed: DataFrame, out_dir: str, checkpoint: str, lateness: str = "1 day",
                     trigger: dict | None = None) -> StreamingQuery:
    """Normalize the feed continuously: typed records and quarantine side by side.

    Landed copies share seq and record time, so they are dropped within the
    watermark (``dropDuplicatesWithinWatermark`` keeps state only for the
    lateness bound).  Each micro-batch is parsed once and written to
    ``out_dir/outcome=typed/batch=<id>`` and ``out_dir/outcome=quarantine/
    batch=<id>``; a replayed batch overwrites its own folders.
    """
    unique = feed.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["seq"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = N._outcomes(N.parse_feed(batch))
        out = tagged.select(
            F.when(F.col("ok"), "typed").otherwise("quarantine").alias("outcome"),
            F.lit(batch_id).alias("batch"),
            "seq", "ts", "key", "op", "x",
            F.when(~F.col("ok"), F.col("value")).alias("value"), "reason")
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("outcome", "batch").parquet(out_dir))

    return _start(unique.writeStream.foreachBatch(write_batch), checkpoint, trigger)
