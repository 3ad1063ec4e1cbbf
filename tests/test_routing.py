"""Size bands, alert text and band summaries."""

from __future__ import annotations

from pyspark.sql import functions as F

from satflow.functions.bands import size_band
from satflow.operators import routing as R

from helpers import assert_same_rows, duck, fetch


def test_band_edges(spark):
    cases = [(-1.0, 1), (0.0, 1), (0.99999999, 1), (1.0, 2), (9.99999999, 2), (10.0, 3),
             (49.99999999, 3), (50.0, 4), (99.99999999, 4), (100.0, 5), (999.99999999, 5),
             (1000.0, 6), (float("inf"), 6), (float("-inf"), 1), (float("nan"), None),
             (None, None)]
    df = spark.createDataFrame([(v,) for v, _ in cases], "v double")
    got = [r.c for r in df.select(size_band(F.col("v")).alias("c")).collect()]
    assert got == [c for _, c in cases]


def test_alert_text(spark, sf001):
    from satflow.sources.tables import read_tx_typed
    alerts = R.threshold_alerts(read_tx_typed(spark, sf001)).collect()
    assert alerts
    for a in alerts:
        if a.severity == "ALERT_high":
            head = f"ALERT_high: transaction with hash: {a.key}\n100 <= Value: "
            assert a.message.startswith(head) and a.message.endswith(" < 1000 btc\n")
            assert 100 <= a.total_input < 1000
        else:
            head = f"ALERT_very_high: transaction with hash: {a.key}\n1000 <= Value: "
            assert a.message.startswith(head) and a.message.endswith(" btc\n")
            assert a.total_input >= 1000


def test_percent_in_data_is_copied(spark):
    from satflow.functions.bands import alert_message
    df = spark.createDataFrame([("ALERT_high", "k%s", "{\"a\":\"100%\"}")], "s string, k string, r string")
    msg = df.select(alert_message(F.col("s"), F.col("k"), F.col("r"))).first()[0]
    assert "k%s" in msg and "100%" in msg


def test_matches_duckdb_statements_of_routing(spark, sf001):
    from satflow.plans import routing as P
    con = duck(sf001)
    for fn, sql in [(P.route_by_size, P.ROUTE_BY_SIZE_SQL), (P.band_summary, P.BAND_SUMMARY_SQL),
                    (P.alert_rate_windows, P.ALERT_RATE_WINDOWS_SQL),
                    (P.events_route_by_value, P.EVENTS_ROUTE_BY_VALUE_SQL),
                    (P.band_bars, P.BAND_BARS_SQL)]:
        assert_same_rows(fn(spark, sf001), fetch(con, sql))


def test_bands_partition_records(spark, data_root):
    from satflow.sources.tables import read_tx_typed
    typed = read_tx_typed(spark, f"{data_root}/odd")
    kept = R.routed_rows(typed).count()
    dropped = typed.filter(F.col("x.total_input").isNull() | F.isnan("x.total_input")).count()
    assert kept + dropped == typed.count()


def test_six_band_destinations_even_when_empty(spark, scratch):
    import os
    from satflow.sources.sinks import write_by_band
    rows = spark.createDataFrame(
        [(1, "k1", 0.5, 1), (2, "k2", 5.0, 2)],
        "seq bigint, key string, total_input double, category int")
    write_by_band(rows, f"{scratch}/bands")
    assert sorted(d for d in os.listdir(f"{scratch}/bands") if d.startswith("category=")) == \
        [f"category={b}" for b in range(1, 7)]
    back = spark.read.parquet(f"{scratch}/bands")
    assert back.count() == 2


def test_quarantine_written_beside_typed(spark, sf001):
    from satflow.operators import normalize as N
    from satflow.session import run_dir
    from satflow.sources.tables import read_tx_feed
    feed = read_tx_feed(spark, sf001)
    typed_dir, bad_dir = N.write_outcomes(feed, run_dir(spark, "outcomes-test"))
    import os.path
    assert os.path.dirname(typed_dir) == os.path.dirname(bad_dir)
    good, bad = N.split_feed(feed)
    assert N.read_typed_outcome(spark, typed_dir).exceptAll(good).count() == 0
    assert N.read_quarantine_outcome(spark, bad_dir).exceptAll(bad).count() == 0
    assert N.read_typed_outcome(spark, typed_dir).count() == good.count()
