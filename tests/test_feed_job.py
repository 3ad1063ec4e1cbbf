"""One job over the whole chain: all counts add up, and a second run changes nothing."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F
from satflow.plans import feed_job as J
from satflow.sources.tables import read_tx_feed
from satflow.streaming.jobs import read_alert_log


def _files(base: str) -> dict[str, float]:
    return {p: os.path.getmtime(p) for p in glob.glob(f"{base}/**", recursive=True)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_counts_add_up_and_a_second_run_changes_nothing(spark, data_root, scratch, folder):
    feed = read_tx_feed(spark, f"{data_root}/{folder}")
    report = J.process_feed(feed, scratch).toPandas()
    before = _files(scratch)
    again = J.process_feed(feed.repartition(3), scratch).toPandas()
    assert _files(scratch) == before
    assert sorted(map(str, again.itertuples(index=False))) == sorted(map(str, report.itertuples(index=False)))
    assert report.n_landed.sum() == feed.count()
    assert (report.n_messages == report.n_typed + report.n_quarantined).all()
    out, = report.folder.unique()
    assert len(glob.glob(f"{out}/bands/category=*")) == 6
    assert report.n_routed.sum() == spark.read.parquet(f"{out}/bands").count()
    logs = read_alert_log(spark, f"{out}/alerts")
    assert len(glob.glob(f"{out}/alerts/severity=*")) == 2
    assert report.n_alerts.sum() == logs.where(F.col("message") != "").count()
    for dest in ("trend", "AD", "RSI", "ADX"):
        assert report.n_bars.sum() == spark.read.parquet(f"{out}/{dest}").count()


def test_a_run_that_broke_off_does_not_count(spark, data_root, scratch, monkeypatch):
    feed = read_tx_feed(spark, f"{data_root}/sf0.001").limit(50).cache()

    def lost(*_):
        raise RuntimeError("executor lost")

    with monkeypatch.context() as broken:
        broken.setattr(J, "write_trend_sinks", lost)
        with pytest.raises(RuntimeError):
            J.process_feed(feed, scratch)
    assert J.run_record(spark, scratch, J.input_mark(feed)).isEmpty()
    assert J.process_feed(feed, scratch).agg(F.sum("n_landed")).first()[0] == 50
    more = J.process_feed(feed.union(feed.limit(1)), scratch)
    assert more.agg(F.sum("n_landed")).first()[0] == 51


def test_unrouted_records_are_counted_in_the_same_scan(spark, scratch):
    # Made-up messages: one amount is not a number, so its record is typed but takes no route.
    def message(value: str) -> str:
        prev = f'{{"spent":true,"tx_index":1,"type":0,"addr":"a","value":{value},"n":0,"script":"p"}}'
        return ('{"op":"utx","x":{"lock_time":0,"ver":1,"size":1,"time":1,"tx_index":1,"vin_sz":1,"vout_sz":0,'
                f'"hash":"h","relayed_by":"r","inputs":[{{"sequence":1,"script":"s","prev_out":{prev}}}],"out":[]}}}}')

    rows = [(1, "2024-01-01 00:10:00", message('"NaN"')), (2, "2024-01-01 01:10:00", message("20000000000")),
            (3, "2024-01-01 01:20:00", message('"NaN"')), (4, "2024-01-01 01:30:00", "{}")]
    feed = spark.createDataFrame(rows, "seq bigint, ts string, value string").withColumn("ts", F.to_timestamp("ts"))
    counts = J._write_destinations(feed, scratch)
    # The landed messages twice; typed records, quarantine and trends once each.
    assert counts._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 5
    found = counts.orderBy("hour_start").select("n_typed", "n_routed", "n_alerts", "total_input", "fees").collect()
    assert [tuple(r) for r in found] == [(1, 0, 0, 0.0, 0.0), (2, 1, 1, 200.0, 200.0)]
