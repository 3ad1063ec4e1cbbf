"""Normalization of raw messages: totals, defaults and quarantine."""

from __future__ import annotations

import copy
import json

from satflow.operators import normalize as N
from satflow.operators import routing as R

# A made-up transaction message for the test: three inputs of 0.7, 0.2 and
# 0.1 BTC whose double sum falls just below 1, two outputs, one without an
# address.
BASE = {
    "op": "utx",
    "x": {
        "lock_time": 0, "ver": 1, "size": 225, "time": 1704067200, "tx_index": 1,
        "vin_sz": 3, "vout_sz": 2, "hash": "h1", "relayed_by": "0.0.0.0",
        "inputs": [
            {"sequence": 1, "script": "s", "prev_out": {"spent": True, "tx_index": 91, "type": 0,
                                                      "addr": "a", "value": 70000000, "n": 0,
                                                      "script": "p"}},
            {"sequence": 2, "script": "s", "prev_out": {"spent": True, "tx_index": 92, "type": 0,
                                                      "addr": "b", "value": 20000000, "n": 0,
                                                      "script": "p"}},
            {"sequence": 3, "script": "s", "prev_out": {"spent": True, "tx_index": 93, "type": 0,
                                                      "addr": "c", "value": 10000000, "n": 0,
                                                      "script": "p"}},
        ],
        "out": [
            {"spent": False, "tx_index": 1, "type": 0, "addr": "d", "value": 60000000, "n": 0,
             "script": "o"},
            {"spent": False, "tx_index": 1, "type": 0, "addr": None, "value": 39990000, "n": 1,
             "script": "o"},
        ],
    },
}


def variant(change) -> str:
    msg = copy.deepcopy(BASE)
    change(msg)
    return json.dumps(msg)


def feed_df(spark, messages):
    rows = [(i, f"2024-01-01 00:00:{i:02d}", m) for i, m in enumerate(messages)]
    return spark.createDataFrame(rows, "seq bigint, ts string, value string").selectExpr(
        "seq", "CAST(ts AS timestamp) AS ts", "value")


def normalize_one(spark, message):
    good, bad = N.split_feed(feed_df(spark, [message]))
    return good.collect(), bad.collect()


def test_left_to_right_totals(spark):
    good, bad = normalize_one(spark, json.dumps(BASE))
    assert not bad
    x = good[0]["x"]
    assert good[0]["key"] == "h1"
    assert x["total_input"] == 0.9999999999999999
    assert x["total_output"] == 0.9999
    assert x["fees"] == 9.999999999987796e-05
    assert x["out"][1]["addr"] == "null"
    assert x["inputs"][0]["prev_out"]["value"] == 0.7


def test_band_of_just_below_one(spark):
    typed, _ = N.split_feed(feed_df(spark, [json.dumps(BASE)]))
    assert R.routed_rows(typed).collect()[0]["category"] == 1


def test_used_inputs_follow_vin_sz(spark):
    def one(m):
        m["x"]["vin_sz"] = 1
    good, _ = normalize_one(spark, variant(one))
    x = good[0]["x"]
    assert len(x["inputs"]) == 1 and x["total_input"] == 0.7 and x["fees"] < 0

    for n in (0, -1):
        def none(m, n=n):
            m["x"]["vin_sz"] = n
        good, _ = normalize_one(spark, variant(none))
        assert good[0]["x"]["inputs"] == [] and good[0]["x"]["total_input"] == 0.0


def test_output_address_defaults(spark):
    def number(m):
        m["x"]["out"][0]["addr"] = 12

    def absent(m):
        del m["x"]["out"][0]["addr"]
    for change in (number, absent):
        good, _ = normalize_one(spark, variant(change))
        assert good[0]["x"]["out"][0]["addr"] == "null"


def test_digit_strings_and_nan_values(spark):
    def digits(m):
        m["x"]["ver"] = "2"
        m["x"]["inputs"][0]["prev_out"]["value"] = "NaN"
    good, _ = normalize_one(spark, variant(digits))
    x = good[0]["x"]
    assert x["ver"] == 2
    assert x["total_input"] != x["total_input"]


def test_quarantine_reasons(spark):
    def too_many(m):
        m["x"]["vin_sz"] = 4

    def input_addr_null(m):
        m["x"]["inputs"][1]["prev_out"]["addr"] = None

    def input_addr_absent(m):
        del m["x"]["inputs"][1]["prev_out"]["addr"]

    def no_hash(m):
        del m["x"]["hash"]

    def null_hash(m):
        m["x"]["hash"] = None

    def boolean_long(m):
        m["x"]["size"] = True
    bad_messages = [variant(c) for c in (too_many, input_addr_null, input_addr_absent,
                                         no_hash, null_hash, boolean_long)]
    bad_messages += ["", "{\"op\":\"pong\"}", "{\"op\":\"utx\",\"x\":{", "[1,2]", "null"]
    good, bad = N.split_feed(feed_df(spark, bad_messages))
    assert good.count() == 0
    reasons = bad.collect()
    assert len(reasons) == len(bad_messages)
    assert all(r["reason"] for r in reasons)


def test_copies_count_once_and_outcomes_cover_input(spark, data_root):
    from satflow.sources.tables import read_tx_feed
    feed = read_tx_feed(spark, f"{data_root}/odd")
    good, bad = N.split_feed(feed)
    good_seq = {r.seq for r in good.select("seq").collect()}
    bad_seq = {r.seq for r in bad.select("seq").collect()}
    assert good.count() == len(good_seq) and bad.count() == len(bad_seq)
    assert not good_seq & bad_seq
    assert good_seq | bad_seq == {r.seq for r in feed.select("seq").distinct().collect()}


def test_totals_of_distinct_messages_are_read_without_sorting_texts(spark, data_root):
    from satflow.sources.tables import read_tx_feed
    good = N.normalize_transactions(read_tx_feed(spark, f"{data_root}/odd"))
    totals = good.select("seq", "x.total_input", "x.fees")
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan
    whole = [(r.seq, r.x.total_input, r.x.fees) for r in good.collect()]
    assert sorted(map(str, whole)) == sorted(str(tuple(r)) for r in totals.collect())


def test_copies_nulls_and_empty_feeds(spark):
    # Made-up messages: a copy, a missing text, a missing log position.
    good_text, bad_text = json.dumps(BASE), '{"op":"pong"}'
    rows = [(1, good_text), (1, good_text), (2, None), (2, None), (3, bad_text), (None, good_text), (None, good_text)]
    feed = spark.createDataFrame(rows, "seq bigint, value string").selectExpr(
        "seq", "CAST(NULL AS timestamp) AS ts", "value")
    good, bad = N.split_feed(feed)
    assert sorted((str(r.seq), r.key) for r in good.collect()) == [("1", "h1"), ("None", "h1")]
    assert sorted((r.seq, r.value, r.reason) for r in bad.collect()) == [
        (2, None, "not valid JSON"), (3, bad_text, "x missing or null")]
    assert [part.count() for part in N.split_feed(feed.limit(0))] == [0, 0]


def test_kafka_helpers_refuse_without_connector(spark):
    import pytest
    from satflow.sources import kafka
    try:
        kafka.read_feed_stream(spark, "localhost:9092", "feed")
    except RuntimeError:
        return
    pytest.skip("connector present")
