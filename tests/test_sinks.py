"""Routes by the caller's conditions and records published by key, read back whole."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from satflow.operators.routing import route_records
from satflow.plans import blocks as P
from satflow.plans import routing as RP
from satflow.schemas import TX_TYPED
from satflow.sources.sinks import publish_keyed, read_keyed, record_text, restored, write_by_route
from satflow.sources.tables import read_block_members, read_blocks, read_tx_typed
from satflow.streaming.jobs import fan_out_stream

from helpers import assert_same_rows, duck, fetch


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_route_by_shape(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same_rows(RP.route_by_shape(spark, path), fetch(duck(path), RP.ROUTE_BY_SHAPE_SQL))


def _routes():
    return {"low": F.col("v") < 10, "even": F.col("v") % 2 == 0, "never": F.col("v") < 0}


def test_first_condition_wins_and_every_route_has_a_table(spark, scratch):
    rows = spark.createDataFrame([(4,), (12,), (13,), (None,)], "v int")
    routed = route_records(rows, _routes())
    assert sorted(map(tuple, routed.collect())) == [(4, "low"), (12, "even")]
    write_by_route(routed, f"{scratch}/out", "route", _routes())
    assert {r: spark.read.parquet(f"{scratch}/out/route={r}").count() for r in _routes()} == {
        "low": 1, "even": 1, "never": 0}


def test_stream_takes_the_same_routes(spark, scratch):
    spark.createDataFrame([(4,), (12,), (13,)], "v int").write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema("v int").parquet(f"{scratch}/in")
    for _ in range(2):
        fan_out_stream(route_records(stream, _routes()), "route", _routes(), f"{scratch}/out",
                       f"{scratch}/checkpoint").awaitTermination()
    assert spark.read.parquet(f"{scratch}/out/route=never").count() == 0
    assert [r.v for r in spark.read.parquet(f"{scratch}/out/route=even").collect()] == [12]


def _plain(value):
    """Rows as text, in which NaN equals NaN and -0.0 differs from 0.0."""
    return sorted(map(repr, value.collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_published_records_are_restored_without_loss(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    typed = read_tx_typed(spark, path)
    found = P.keyed_publish(spark, path).cache()
    schema = typed.select("key", "op", "x").schema
    back = restored(found.where("dest = 'transactions'"), schema)
    assert _plain(back.select("tx_seq", "record.*")) == _plain(typed.select(F.col("seq").alias("tx_seq"), "key", "op", "x"))
    joined = P.C.block_correlation(read_block_members(spark, path), typed, read_blocks(spark, path)).select(
        "tx_seq", "member_seq", "block_seq", "block_hash", F.col("tag").alias("op"), "xtx", "xblock")
    schema = joined.select("block_hash", "op", "xtx", "xblock").schema
    back = restored(found.where("dest = 'joined'"), schema)
    assert _plain(back.select("tx_seq", "member_seq", "block_seq", "record.*")) == _plain(joined)
    assert found.where("key <> coalesce(get_json_object(value, '$.key'), get_json_object(value, '$.block_hash'))").isEmpty()


def test_odd_values_survive_and_a_key_is_read_alone(spark, scratch):
    body = {f.name: None for f in TX_TYPED["x"].dataType.fields}
    prev = {"spent": None, "tx_index": 2**62, "type": 0, "addr": 'a"\n\\ ', "value": float("nan"), "n": 0, "script": ""}
    rows = [(1, None, "k", "op", None), (2, None, "k", None, body),
            (3, None, "", "op", body | {"inputs": [], "out": [None], "fees": float("-inf"), "total_input": 0.1 + 0.2}),
            (4, None, "other", "op", body | {"inputs": [{"sequence": 1, "script": None, "prev_out": None},
                                                        {"sequence": None, "script": "s", "prev_out": prev}]})]
    frame = spark.createDataFrame(rows, TX_TYPED)
    publish_keyed(frame.select("key", "seq", record_text("key", "op", "x").alias("value")), f"{scratch}/keyed")
    back = restored(read_keyed(spark, f"{scratch}/keyed"), frame.select("key", "op", "x").schema)
    assert _plain(back.select("seq", "record.*")) == _plain(frame.select("seq", "key", "op", "x"))
    one = read_keyed(spark, f"{scratch}/keyed", "k")
    assert sorted(r.seq for r in one.collect()) == [1, 2]
    assert "part" in one._jdf.queryExecution().executedPlan().toString().split("PartitionFilters")[1].split("PushedFilters")[0]
