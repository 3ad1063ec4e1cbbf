"""Streams replayed in several batches, stopped and restarted, equal batch results."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from satflow.operators import routing as R
from satflow.schemas import TX_TYPED
from satflow.sources.tables import read_tx_typed
from satflow.streaming import jobs as S

from helpers import assert_same_rows


def _land_in_files(spark, sf001, folder, parts=4):
    typed = read_tx_typed(spark, sf001)
    bounds = typed.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    for i in range(parts):
        part = typed
        if edges[i] is not None:
            part = part.filter(F.col("seq") > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col("seq") <= edges[i + 1])
        part.coalesce(1).write.mode("append").parquet(folder)
    return typed


_LANDED = [0]


def _land_copy(src: str, dst: str) -> None:
    """Copy a file into a stream source with a later modification time than
    any file landed before it, so the source reads files in landing order."""
    shutil.copy(src, dst)
    _LANDED[0] += 1
    stamp = 1_700_000_000 + _LANDED[0]
    os.utime(dst, (stamp, stamp))


def test_route_and_summary_survive_restart(spark, sf001, scratch):
    typed = _land_in_files(spark, sf001, f"{scratch}/staged")
    files = sorted((f for f in os.listdir(f"{scratch}/staged") if f.endswith(".parquet")),
                   key=lambda f: os.path.getmtime(f"{scratch}/staged/{f}"))
    os.makedirs(f"{scratch}/src")

    def src():
        return (spark.readStream.schema(TX_TYPED).option("maxFilesPerTrigger", 1)
                .parquet(f"{scratch}/src"))
    # The jobs stop after the first half of the log; the rest lands; they resume.
    for stage in (files[: len(files) // 2], files[len(files) // 2:]):
        for name in stage:
            _land_copy(f"{scratch}/staged/{name}", f"{scratch}/src/{name}")
        S.route_stream(src(), f"{scratch}/bands", f"{scratch}/cp").awaitTermination()
        S.band_summary_stream(src(), f"{scratch}/summary", f"{scratch}/cp2").awaitTermination()
    got = spark.read.parquet(f"{scratch}/bands").select(
        "seq", "ts", "key", "total_input", F.col("category").cast("int").alias("category"))
    assert_same_rows(got.toPandas(), R.routed_rows(typed).toPandas())
    got = S.latest_summary(spark.read.parquet(f"{scratch}/summary"))
    assert_same_rows(got.toPandas(), R.band_summary(typed).toPandas())


def test_alert_logs_hold_each_alert_once(spark, sf001, scratch):
    typed = _land_in_files(spark, sf001, f"{scratch}/src", parts=3)
    src = spark.readStream.schema(TX_TYPED).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/src")
    S.alert_stream(src, f"{scratch}/alerts", f"{scratch}/logs", f"{scratch}/cp").awaitTermination()
    logs = S.read_alert_log(spark, f"{scratch}/logs").toPandas()
    want = R.threshold_alerts(typed).select("severity", "message").toPandas()
    assert_same_rows(logs, want)


def test_alert_logs_are_two_even_without_alerts(spark, sf001, scratch):
    typed = _land_in_files(spark, sf001, f"{scratch}/src", parts=2)
    src = spark.readStream.schema(TX_TYPED).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/src")
    for name, rows in (("all", src), ("quiet", src.where("x.total_input < 1"))):
        S.alert_stream(rows, f"{scratch}/{name}-alerts", f"{scratch}/{name}", f"{scratch}/{name}-cp").awaitTermination()
        logs = [d for d in os.listdir(f"{scratch}/{name}") if d.startswith("severity=")]
        assert sorted(logs) == ["severity=ALERT_high", "severity=ALERT_very_high"]
    assert S.read_alert_log(spark, f"{scratch}/all").count() == R.threshold_alerts(typed).count()
    assert S.read_alert_log(spark, f"{scratch}/quiet").count() == 0


def test_stream_scan_of_a_uri(spark, sf001):
    from satflow.plans import streams
    assert streams.raw_landing(spark, f"file://{sf001}").count() == streams.raw_landing(spark, sf001).count()


def _kept_after_watermark(typed, parts):
    """Records a ten-minute watermark keeps when the table arrives in
    ``parts`` seq-ordered micro-batches, and the final watermark."""
    import pandas as pd
    # Expected: the watermark after a batch is the latest event time so far
    # less ten minutes.  Input rows count as late against the watermark
    # that was current when the previous batch ran (Spark keeps separate
    # watermarks for late rows and for state eviction), and a late row's
    # window must have ended by then.
    rows = typed.select("seq", "ts", F.col("x.total_input").alias("v")).toPandas()
    bounds = typed.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)
    rows["batch"] = sum((rows.seq > b).astype(int) for b in bounds)
    rows = rows[rows.v.notna() & ~rows.v.isna()].sort_values(["batch", "ts", "seq"])
    kept, marks, latest = [], [None], None
    for _, part in rows.groupby("batch", sort=True):
        wm = marks[-2] if len(marks) >= 2 else None
        start = part.ts.dt.floor("10s")
        ok = part if wm is None else part[start + pd.Timedelta(seconds=10) > wm]
        kept.append(ok)
        latest = part.ts.max() if latest is None else max(latest, part.ts.max())
        marks.append(latest - pd.Timedelta(minutes=10))
    kept = pd.concat(kept)
    assert len(kept) < len(rows), "the replay should hold records later than ten minutes"
    return typed.sparkSession.createDataFrame(kept[["seq", "ts", "v"]]), marks[-1]


def test_bar_stream_drops_records_behind_the_watermark(spark, data_root, scratch):
    from satflow.operators import bars as B
    parts = 8
    typed = _land_in_files(spark, f"{data_root}/sf0.1", f"{scratch}/src", parts=parts)
    src = spark.readStream.schema(TX_TYPED).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/src")
    S.bars_stream(src, f"{scratch}/bars", f"{scratch}/cp", lateness="10 minutes").awaitTermination()
    got = S.latest_bars(spark.read.parquet(f"{scratch}/bars")).select(
        "window_start", "window_end", "n", "total", "open", "high", "low", "close")
    kept, _ = _kept_after_watermark(typed, parts)
    assert_same_rows(got, B.tumbling_bars(kept, "v").toPandas())


def test_closed_bars_emit_each_window_once_after_the_watermark(spark, data_root, scratch):
    from satflow.operators import bars as B
    parts = 8
    typed = _land_in_files(spark, f"{data_root}/sf0.1", f"{scratch}/src", parts=parts)
    src = spark.readStream.schema(TX_TYPED).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/src")
    S.closed_bars_stream(src, f"{scratch}/bars", f"{scratch}/cp",
                         lateness="10 minutes").awaitTermination()
    got = spark.read.parquet(f"{scratch}/bars").select(
        "window_start", "window_end", "n", "total", "open", "high", "low", "close")
    assert got.count() == got.select("window_start").distinct().count()
    kept, final_mark = _kept_after_watermark(typed, parts)
    want = B.tumbling_bars(kept, "v").filter(F.col("window_end") <= F.lit(final_mark))
    assert_same_rows(got, want.toPandas())


def test_stream_correlation_over_batches_equals_batch(spark, sf001, scratch):
    from satflow.operators import correlate as C
    from satflow.schemas import BLOCK_MEMBERS, BLOCKS
    from satflow.sources.tables import read_block_members, read_blocks
    tables = {"tx_typed": (read_tx_typed(spark, sf001), TX_TYPED),
              "block_members": (read_block_members(spark, sf001), BLOCK_MEMBERS),
              "blocks": (read_blocks(spark, sf001), BLOCKS)}
    streams = {}
    for name, (df, schema) in tables.items():
        edges = df.select(F.unix_micros("ts").alias("u")).approxQuantile("u", [1 / 3, 2 / 3], 0.0)
        bounds = [None] + edges + [None]
        for i in range(3):
            part = df
            if bounds[i] is not None:
                part = part.filter(F.unix_micros("ts") > bounds[i])
            if bounds[i + 1] is not None:
                part = part.filter(F.unix_micros("ts") <= bounds[i + 1])
            part.coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        streams[name] = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
                         .parquet(f"{scratch}/{name}"))
    S.correlation_stream(streams["block_members"], streams["tx_typed"], streams["blocks"],
                         f"{scratch}/out", f"{scratch}/cp").awaitTermination()
    got = spark.read.parquet(f"{scratch}/out")
    want = C.block_correlation(tables["block_members"][0], tables["tx_typed"][0],
                               tables["blocks"][0])
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_normalize_drops_copies_across_batches(spark, sf001, scratch):
    from satflow.operators import normalize as N
    from satflow.schemas import TX_FEED
    from satflow.sources.tables import read_tx_feed
    feed = read_tx_feed(spark, sf001)
    cut = feed.approxQuantile("seq", [0.5], 0.0)[0]
    feed.filter(F.col("seq") <= cut).coalesce(1).write.parquet(f"{scratch}/feed/part=1")
    feed.filter(F.col("seq") > cut).coalesce(1).write.parquet(f"{scratch}/feed/part=2")
    # A later file repeats landed rows of the first one (same seq, ts, value).
    feed.filter(F.col("seq") <= cut).coalesce(1).write.parquet(f"{scratch}/feed/part=3")
    src = (spark.readStream.schema(TX_FEED).option("maxFilesPerTrigger", 1)
           .option("recursiveFileLookup", "true").parquet(f"{scratch}/feed"))
    S.normalize_stream(src, f"{scratch}/out", f"{scratch}/cp").awaitTermination()
    typed = spark.read.parquet(f"{scratch}/out/outcome=typed").select("seq", "ts", "key", "op", "x")
    bad = spark.read.parquet(f"{scratch}/out/outcome=quarantine").select("seq", "ts", "value", "reason")
    good_want, bad_want = N.split_feed(feed)
    assert typed.count() == good_want.count() and bad.count() == bad_want.count()
    assert typed.exceptAll(good_want).count() == 0
    assert bad.exceptAll(bad_want).count() == 0


def test_raw_landing_resumes_without_loss_or_duplicates(spark, data_root, scratch):
    from satflow.schemas import TX_FEED
    from satflow.sources.tables import read_tx_feed
    # The odd feed holds rows landed twice with the same seq, ts and value.
    feed = read_tx_feed(spark, f"{data_root}/odd")
    cut = feed.approxQuantile("seq", [0.5], 0.0)[0]
    feed.filter(F.col("seq") <= cut).coalesce(1).write.parquet(f"{scratch}/staged/a")
    feed.filter(F.col("seq") > cut).coalesce(1).write.parquet(f"{scratch}/staged/b")
    os.makedirs(f"{scratch}/src")

    def src():
        return spark.readStream.schema(TX_FEED).parquet(f"{scratch}/src")
    for stage in ("a", "b"):
        for name in sorted(os.listdir(f"{scratch}/staged/{stage}")):
            if name.endswith(".parquet"):
                _land_copy(f"{scratch}/staged/{stage}/{name}", f"{scratch}/src/{stage}-{name}")
        S.land_raw(src(), f"{scratch}/landed", f"{scratch}/cp").awaitTermination()
    S.land_raw(src(), f"{scratch}/landed", f"{scratch}/cp").awaitTermination()
    landed = spark.read.parquet(f"{scratch}/landed")
    assert landed.count() == feed.count() > feed.select("seq").distinct().count()
    assert landed.exceptAll(feed).count() == 0 and feed.exceptAll(landed).count() == 0


def test_membership_stream_exactly_once_across_restart(spark, sf001, scratch):
    from satflow.operators import correlate as C
    from satflow.schemas import BLOCKS
    from satflow.sources.tables import read_blocks
    blocks = read_blocks(spark, sf001)
    cut = blocks.approxQuantile("seq", [0.5], 0.0)[0]
    blocks.filter(F.col("seq") <= cut).coalesce(1).write.parquet(f"{scratch}/staged/a")
    blocks.filter(F.col("seq") > cut).coalesce(1).write.parquet(f"{scratch}/staged/b")
    os.makedirs(f"{scratch}/src")
    for stage in ("a", "b"):
        for name in sorted(os.listdir(f"{scratch}/staged/{stage}")):
            if name.endswith(".parquet"):
                _land_copy(f"{scratch}/staged/{stage}/{name}", f"{scratch}/src/{stage}-{name}")
        src = spark.readStream.schema(BLOCKS).parquet(f"{scratch}/src")
        S.membership_stream(src, f"{scratch}/members", f"{scratch}/cp").awaitTermination()
    got = spark.read.parquet(f"{scratch}/members")
    want = C.block_membership(blocks)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_alert_stream_once_across_restart(spark, sf001, scratch):
    typed = _land_in_files(spark, sf001, f"{scratch}/staged", parts=2)
    files = sorted((f for f in os.listdir(f"{scratch}/staged") if f.endswith(".parquet")),
                   key=lambda f: os.path.getmtime(f"{scratch}/staged/{f}"))
    os.makedirs(f"{scratch}/src")
    for name in files:
        _land_copy(f"{scratch}/staged/{name}", f"{scratch}/src/{name}")
        src = spark.readStream.schema(TX_TYPED).parquet(f"{scratch}/src")
        S.alert_stream(src, f"{scratch}/alerts", f"{scratch}/logs",
                       f"{scratch}/cp").awaitTermination()
    want = R.threshold_alerts(typed)
    alerts = spark.read.parquet(f"{scratch}/alerts").select(*want.columns)
    assert_same_rows(alerts.toPandas(), want.toPandas())
    logs = S.read_alert_log(spark, f"{scratch}/logs").toPandas()
    assert_same_rows(logs, want.select("severity", "message").toPandas())
