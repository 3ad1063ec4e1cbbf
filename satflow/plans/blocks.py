"""Jobs that correlate typed transactions with block memberships and blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satflow.operators import correlate as C
from satflow.operators import routing as R
from satflow.plans.duck import nan_safe
from satflow.session import run_dir
from satflow.sources.sinks import publish_keyed, read_keyed, record_text
from satflow.sources.tables import read_block_members, read_blocks, read_tx_typed


def _inputs(spark: SparkSession, tables_dir: str):
    return (read_tx_typed(spark, tables_dir), read_block_members(spark, tables_dir),
            read_blocks(spark, tables_dir))


def block_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block announcements exploded into one membership row per listed index."""
    return C.block_membership(read_blocks(spark, tables_dir))


def membership_tx_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership rows joined to their transactions within five minutes."""
    typed, members, _ = _inputs(spark, tables_dir)
    return C.membership_tx_join(members, typed).select(
        "member_seq", "block_hash", "tx_index", "member_ts", "tx_seq", "tx_ts", "key",
        "joined_ts")


def block_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions correlated with their block through both timed joins."""
    typed, members, blocks = _inputs(spark, tables_dir)
    return C.block_correlation(members, typed, blocks)


def correlation_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records the correlation omits, with the reason."""
    typed, members, blocks = _inputs(spark, tables_dir)
    return C.correlation_misses(typed, members, blocks)


def block_fill_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per correlated block: joined rows, transactions, value and fees."""
    return C.block_fill_summary(block_correlation(spark, tables_dir))


def confirmation_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from each correlated record to its membership and mining times."""
    return C.confirmation_latency(block_correlation(spark, tables_dir))


def alert_confirmations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-value alerts followed into the block that confirmed them, if any."""
    typed, members, blocks = _inputs(spark, tables_dir)
    alerts = R.threshold_alerts(typed).drop("message")
    return C.alert_confirmations(alerts, C.block_correlation(members, typed, blocks))


def keyed_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions under their hash and correlated rows under their block's hash, as text, read back."""
    typed, members, blocks = _inputs(spark, tables_dir)
    base, none = run_dir(spark, "keyed_publish"), F.lit(None).cast("bigint")
    publish_keyed(typed.select(
        "key", F.col("seq").alias("tx_seq"), none.alias("member_seq"), none.alias("block_seq"),
        record_text("key", "op", "x").alias("value")), f"{base}/transactions")
    publish_keyed(C.block_correlation(members, typed, blocks).withColumnRenamed("tag", "op").select(
        F.col("block_hash").alias("key"), "tx_seq", "member_seq", "block_seq",
        record_text("block_hash", "op", "xtx", "xblock").alias("value")), f"{base}/joined")
    found = [read_keyed(spark, f"{base}/{dest}").select(F.lit(dest).alias("dest"), "*")
             for dest in ("transactions", "joined")]
    return found[0].unionByName(found[1])


def block_tx_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per block, the share of its listed transactions the typed stream saw."""
    return C.block_tx_coverage(read_blocks(spark, tables_dir), read_tx_typed(spark, tables_dir))


def unconfirmed_pool_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending (seen, not yet placed in a block) transactions at each full hour."""
    typed, members, _ = _inputs(spark, tables_dir)
    return C.unconfirmed_pool_snapshot(typed, members)


# DuckDB statements of the correlation jobs over the stored tables.
BLOCK_MEMBERSHIP_SQL = nan_safe("""
SELECT seq AS block_seq, CAST(pos - 1 AS INTEGER) AS pos, block_hash,
       x_block.tx_indexes[pos] AS tx_index, ts
FROM (SELECT *, generate_subscripts(x_block.tx_indexes, 1) AS pos FROM blocks)
""")

BLOCK_CORRELATION_CTE = """
WITH j1 AS (
  SELECT m.seq AS member_seq, m.block_hash, m.ts AS member_ts, t.seq AS tx_seq,
         t.ts AS tx_ts, t.x.tx_index AS tx_index, t.x AS x, greatest(m.ts, t.ts) AS joined_ts
  FROM block_members m JOIN tx_typed t ON m.tx_index = t.x.tx_index
   AND t.ts BETWEEN m.ts - INTERVAL 5 MINUTE AND m.ts + INTERVAL 5 MINUTE),
bc AS (
  SELECT j1.block_hash, j1.tx_seq, j1.member_seq, b.seq AS block_seq, j1.tx_index,
         j1.tx_ts, j1.member_ts, b.ts AS block_ts, j1.x AS xtx, b.x_block AS xblock
  FROM j1 JOIN blocks b ON j1.block_hash = b.block_hash
   AND b.ts BETWEEN j1.joined_ts - INTERVAL 5 MINUTE AND j1.joined_ts + INTERVAL 5 MINUTE)
"""

CORRELATION_MISSES_SQL = BLOCK_CORRELATION_CTE + """
SELECT t.seq, t.key, t.x.tx_index AS tx_index,
       CASE WHEN t.x.tx_index NOT IN (SELECT tx_index FROM block_members
                                      WHERE tx_index IS NOT NULL)
                 OR t.x.tx_index IS NULL THEN 'no_membership'
            WHEN t.seq NOT IN (SELECT tx_seq FROM j1) THEN 'outside_window'
            ELSE 'no_block' END AS reason
FROM tx_typed t WHERE t.seq NOT IN (SELECT tx_seq FROM bc)
"""

BLOCK_FILL_SUMMARY_SQL = BLOCK_CORRELATION_CTE + """
SELECT a.block_hash, a.xb.height AS height, a.xb.n_tx AS n_tx, a.n_rows, a.n_tx_matched,
       s.total_input, s.fees
FROM (SELECT block_hash, arg_min(xblock, block_seq) AS xb, count(*) AS n_rows,
             count(DISTINCT tx_index) AS n_tx_matched FROM bc GROUP BY block_hash) a
JOIN (SELECT block_hash, sum(ti) AS total_input, sum(fe) AS fees
      FROM (SELECT block_hash, tx_seq, any_value(xtx.total_input) AS ti,
                   any_value(xtx.fees) AS fe FROM bc GROUP BY block_hash, tx_seq)
      GROUP BY block_hash) s USING (block_hash)
"""

CONFIRMATION_LATENCY_SQL = BLOCK_CORRELATION_CTE + """
SELECT tx_seq, any_value(tx_index) AS tx_index, block_hash, any_value(tx_ts) AS tx_ts,
       min(member_ts) AS member_ts, to_timestamp(arg_min(xblock.time, block_seq)) AS block_time,
       (epoch_us(min(member_ts)) - epoch_us(any_value(tx_ts))) / 1e6 AS latency_s,
       (arg_min(xblock.time, block_seq) * 1e6 - epoch_us(any_value(tx_ts))) / 1e6 AS mined_s
FROM bc GROUP BY tx_seq, block_hash
"""

MEMBERSHIP_TX_JOIN_SQL = BLOCK_CORRELATION_CTE + """
SELECT j1.member_seq, j1.block_hash, j1.tx_index, j1.member_ts, j1.tx_seq, j1.tx_ts,
       t.key, j1.joined_ts
FROM j1 JOIN tx_typed t ON t.seq = j1.tx_seq
"""

ALERT_CONFIRMATIONS_SQL = nan_safe(BLOCK_CORRELATION_CTE + """,
a AS (SELECT seq, key, x.total_input AS total_input,
             CASE WHEN x.total_input >= 1000 THEN 'ALERT_very_high' ELSE 'ALERT_high' END
               AS severity
      FROM tx_typed
      WHERE x.total_input >= 100 AND NOT (isnan(x.total_input))),
f AS (SELECT tx_seq, arg_min(block_hash, (member_ts, block_hash)) AS block_hash
      FROM bc GROUP BY tx_seq)
SELECT a.seq, a.key, a.severity, a.total_input, f.block_hash, f.block_hash IS NOT NULL AS confirmed
FROM a LEFT JOIN f ON f.tx_seq = a.seq
""")

UNCONFIRMED_POOL_SNAPSHOT_SQL = nan_safe("""
WITH hours AS (
  SELECT unnest(generate_series(time_bucket(INTERVAL 1 HOUR, min(ts)), max(ts),
                                INTERVAL 1 HOUR)) AS h0,
         min(ts) AS lo, max(ts) AS hi
  FROM tx_typed),
snaps AS (SELECT h0 AS snapshot_ts FROM hours WHERE h0 >= lo AND h0 <= hi),
seen AS (SELECT x.tx_index AS tx_index, min(ts) AS seen, arg_min(x.total_input, seq) AS v
         FROM tx_typed WHERE x.tx_index IS NOT NULL GROUP BY 1),
placed AS (SELECT tx_index, min(ts) AS placed FROM block_members
           WHERE tx_index IS NOT NULL GROUP BY 1)
SELECT s.snapshot_ts,
       count(p.tx_index) AS n_tx,
       CASE WHEN count(*) FILTER (WHERE isnan(p.v)) > 0 THEN 'NaN'::DOUBLE
            ELSE sum(p.v) END AS total_input
FROM snaps s
LEFT JOIN (SELECT seen.*, placed.placed FROM seen LEFT JOIN placed USING (tx_index)) p
  ON p.seen <= s.snapshot_ts AND (p.placed IS NULL OR p.placed > s.snapshot_ts)
GROUP BY s.snapshot_ts
""")

BLOCK_TX_COVERAGE_SQL = """
WITH first AS (SELECT block_hash, arg_min(x_block, seq) AS xb FROM blocks GROUP BY block_hash),
listed AS (SELECT DISTINCT block_hash, xb.height AS height, xb.n_tx AS n_tx,
                  unnest(xb.tx_indexes) AS tx_index FROM first),
seen AS (SELECT DISTINCT x.tx_index AS tx_index FROM tx_typed WHERE x.tx_index IS NOT NULL)
SELECT block_hash, any_value(height) AS height, any_value(n_tx) AS n_tx, count(*) AS n_listed,
       count(seen.tx_index) AS n_seen, count(seen.tx_index) / count(*) AS coverage
FROM listed LEFT JOIN seen USING (tx_index)
WHERE listed.tx_index IS NOT NULL
GROUP BY block_hash
"""
