"""Chained interval joins of memberships, transactions and blocks."""

from __future__ import annotations

from pyspark.sql import functions as F

from satflow.operators import correlate as C
from satflow.plans import blocks as P
from satflow.schemas import BLOCKS, BLOCK_MEMBERS

from helpers import assert_same_rows, duck, fetch

BASE = 1704067200


def _ts(seconds):
    return F.timestamp_micros(F.lit(int(round((BASE + seconds) * 1_000_000))))


def _typed(spark, rows):
    df = spark.createDataFrame(rows, "seq bigint, t double, tx_index bigint")
    return df.select("seq", F.expr(f"timestamp_micros(CAST(round(({BASE} + t) * 1000000) AS bigint))")
                     .alias("ts"), F.concat(F.lit("h"), F.col("seq")).alias("key"),
                     F.lit("utx").alias("op"),
                     F.struct(F.col("tx_index").alias("tx_index"),
                              F.lit(1.0).alias("total_input"), F.lit(0.1).alias("fees")).alias("x"))


def test_join_edges(spark):
    # Block A at 1000 s, block B at 900 s; every membership record at 1000 s.
    typed = _typed(spark, [(1, 700.0, 1), (2, 699.999, 2), (3, 1300.0, 3), (4, 900.0, 4),
                           (5, 950.0, 4), (6, 1000.0, 5), (7, 1290.0, 7)])
    t1000 = f"timestamp_micros({(BASE + 1000) * 1_000_000})"
    members = spark.createDataFrame(
        [(i, "A" if k != 7 else "B", k) for i, k in enumerate([1, 2, 3, 4, 6, 7])],
        "seq bigint, block_hash string, tx_index bigint").selectExpr(
        "seq", f"{t1000} AS ts", "block_hash", "tx_index")
    blocks = spark.createDataFrame(
        [(1, "A", 1000), (2, "B", 900)], "seq bigint, block_hash string, t bigint").selectExpr(
        "seq", f"timestamp_micros(({BASE} + t) * 1000000) AS ts", "block_hash",
        "named_struct('height', seq, 'n_tx', 1L, 'time', t, 'size', 1L, 'prev_block', "
        "CAST(NULL AS string), 'tx_indexes', array(1L)) AS x_block")
    out = C.block_correlation(members, typed, blocks).select("tx_index").collect()
    counts = {}
    for r in out:
        counts[r.tx_index] = counts.get(r.tx_index, 0) + 1
    assert counts == {1: 1, 3: 1, 4: 2}
    misses = {r.seq: r.reason for r in C.correlation_misses(typed, members, blocks).collect()}
    assert misses == {2: "outside_window", 6: "no_membership", 7: "no_block"}


def test_membership_explode_keeps_nulls(spark):
    blocks = spark.createDataFrame(
        [(1, None, "b1", (1, 3, 0, 0, None, [10, None, 12])), (2, None, "b2", (2, 0, 0, 0, "b1", []))],
        BLOCKS)
    rows = C.block_membership(blocks).orderBy("block_seq", "pos").collect()
    assert [(r.block_seq, r.pos, r.tx_index) for r in rows] == [(1, 0, 10), (1, 1, None), (1, 2, 12)]
    assert BLOCK_MEMBERS.fieldNames()[:3] == ["seq", "ts", "block_hash"]


def test_matches_duckdb_statements_of_correlation(spark, sf001):
    con = duck(sf001)
    for fn, sql in [(P.block_membership, P.BLOCK_MEMBERSHIP_SQL),
                    (P.correlation_misses, P.CORRELATION_MISSES_SQL),
                    (P.block_fill_summary, P.BLOCK_FILL_SUMMARY_SQL),
                    (P.confirmation_latency, P.CONFIRMATION_LATENCY_SQL),
                    (P.membership_tx_join, P.MEMBERSHIP_TX_JOIN_SQL),
                    (P.alert_confirmations, P.ALERT_CONFIRMATIONS_SQL),
                    (P.unconfirmed_pool_snapshot, P.UNCONFIRMED_POOL_SNAPSHOT_SQL),
                    (P.block_tx_coverage, P.BLOCK_TX_COVERAGE_SQL)]:
        assert_same_rows(fn(spark, sf001), fetch(con, sql))


def test_misses_and_matches_cover_records(spark, sf001):
    matched = {r.tx_seq for r in P.block_correlation(spark, sf001).select("tx_seq").collect()}
    missed = {r.seq for r in P.correlation_misses(spark, sf001).select("seq").collect()}
    from satflow.sources.tables import read_tx_typed
    everything = {r.seq for r in read_tx_typed(spark, sf001).select("seq").collect()}
    assert not matched & missed and matched | missed == everything


def test_pool_snapshot_brute_force(spark, sf001):
    from satflow.sources.tables import read_block_members, read_tx_typed
    typed = read_tx_typed(spark, sf001).select("seq", "ts", "x.tx_index", "x.total_input").toPandas()
    members = read_block_members(spark, sf001).toPandas()
    got = P.unconfirmed_pool_snapshot(spark, sf001).toPandas()
    import pandas as pd
    for frame in (typed, members):
        if getattr(frame.ts.dt, "tz", None) is not None:
            frame["ts"] = frame.ts.dt.tz_convert(None)
    assert len(got) >= 1
    for _, snap in got.iterrows():
        t = pd.Timestamp(snap.snapshot_ts)
        t = t.tz_convert(None) if t.tzinfo is not None else t
        seen = typed[typed.ts <= t].dropna(subset=["tx_index"])
        placed = set(members[members.ts <= t].tx_index.dropna())
        pending = set(seen.tx_index) - placed
        assert snap.n_tx == len(pending)


def test_pool_snapshot_without_full_hour_and_with_infinite_amount(spark):
    from satflow.operators.correlate import unconfirmed_pool_snapshot
    members = spark.createDataFrame([("2024-01-01 01:30:00", 1)], "t string, tx_index bigint").selectExpr(
        "CAST(t AS timestamp) AS ts", "tx_index")
    rows = [(1, "2024-01-01 00:10:00", 1, float("inf")), (2, "2024-01-01 00:20:00", 2, 5.0),
            (3, "2024-01-01 02:05:00", 3, 7.0)]
    typed = spark.createDataFrame(rows, "seq bigint, t string, i bigint, v double").selectExpr(
        "seq", "CAST(t AS timestamp) AS ts", "named_struct('tx_index', i, 'total_input', v) AS x")
    got = [(r.n_tx, r.total_input) for r in unconfirmed_pool_snapshot(typed, members).orderBy("snapshot_ts").collect()]
    assert got == [(2, float("inf")), (1, 5.0)]
    assert unconfirmed_pool_snapshot(typed.where("seq < 3"), members).count() == 0
