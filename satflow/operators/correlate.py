"""Correlation of transactions with the blocks that confirm them.

Two chained inner interval joins, both inclusive within +-5 minutes:

1. membership (block_hash, tx_index, ts) with typed transactions on
   tx_index, within the window around the membership time;
2. that result with block announcements on block_hash, within the window
   around the later of the two times of the first join.

Every qualifying pair is emitted, so repeated records multiply; NULL keys
never match.  Both are interval joins (:mod:`satflow.operators.intervals`):
equi-joins on the key and a cell of time, so no nested-loop join appears and
a busy key is spread over the cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from satflow.operators.intervals import interval_join
from satflow.session import written

# Join window of both correlation joins, inclusive on both ends.
JOIN_WINDOW = "5 minutes"

# Tag the joined record carries.
CORRELATION_TAG = "txWithBlockCorrelation"


def secs(c):
    """Epoch seconds of a timestamp, with microseconds, as double."""
    return F.unix_micros(c) / F.lit(1e6)


def block_membership(blocks: DataFrame) -> DataFrame:
    """One membership row per (block row, list position), at the block's time."""
    return blocks.select(
        F.col("seq").alias("block_seq"), "block_hash", "ts",
        F.posexplode("x_block.tx_indexes").alias("pos", "tx_index"),
    ).select("block_seq", F.col("pos").cast("int").alias("pos"), "block_hash",
             "tx_index", "ts")


def membership_tx_join(members: DataFrame, typed: DataFrame,
                       width: str = JOIN_WINDOW) -> DataFrame:
    """First join: membership rows with the transactions they list.

    ``joined_ts`` is the later of the two record times; the second join is
    anchored on it.
    """
    return interval_join(
        typed, members, [("x.tx_index", "tx_index")], width, width,
        lambda t, m: [m("seq").alias("member_seq"), m("block_hash").alias("block_hash"),
                      m("ts").alias("member_ts"), t("seq").alias("tx_seq"), t("ts").alias("tx_ts"),
                      t("key").alias("key"), t("op").alias("op"), t("x").alias("x"),
                      t("x.tx_index").alias("tx_index"), F.greatest(m("ts"), t("ts")).alias("joined_ts")])


def block_correlation(members: DataFrame, typed: DataFrame, blocks: DataFrame,
                      width: str = JOIN_WINDOW) -> DataFrame:
    """Second join: first-join rows with their block's announcements.

    One row per (membership, transaction, block announcement) triple:
    block_hash, tag, tx_seq, member_seq, block_seq, tx_index, tx_ts,
    member_ts, block_ts, xtx (the transaction body) and xblock.
    """
    return join_blocks(membership_tx_join(members, typed, width), blocks, width)


def join_blocks(first: DataFrame, blocks: DataFrame, width: str = JOIN_WINDOW) -> DataFrame:
    """The second join, from the rows of :func:`membership_tx_join`."""
    kept = ["block_hash", "tx_seq", "member_seq", "tx_index", "tx_ts", "member_ts"]
    return interval_join(
        first, blocks, [("block_hash", "block_hash")], width, width,
        lambda f, b: [*[f(c).alias(c) for c in kept], b("seq").alias("block_seq"), b("ts").alias("block_ts"),
                      f("x").alias("xtx"), b("x_block").alias("xblock"), F.lit(CORRELATION_TAG).alias("tag")],
        times=("joined_ts", "ts"),
    ).select("block_hash", "tag", "tx_seq", "member_seq", "block_seq", "tx_index",
             "tx_ts", "member_ts", "block_ts", "xtx", "xblock")


def correlation_misses(typed: DataFrame, members: DataFrame, blocks: DataFrame,
                       width: str = JOIN_WINDOW) -> DataFrame:
    """Typed records the correlation omits, with the first reason that applies."""
    t = typed.select("seq", "key", F.col("x.tx_index").alias("tx_index"))
    listed = (members.filter(F.col("tx_index").isNotNull())
              .select(F.col("tx_index").alias("_m_idx")).distinct())
    # Both later steps need the first join; only times and keys of it are kept.
    slim = typed.select("seq", "ts", "key", "op", F.struct("x.tx_index").alias("x"))
    first = written(membership_tx_join(members, slim, width), "paired")
    paired = first.select(F.col("tx_seq").alias("_p_seq")).distinct()
    matched = (join_blocks(first, blocks, width)
               .select(F.col("tx_seq").alias("_c_seq")).distinct())
    flagged = (t.join(listed, t["tx_index"] == listed["_m_idx"], "left")
               .join(paired, t["seq"] == paired["_p_seq"], "left")
               .join(matched, t["seq"] == matched["_c_seq"], "left"))
    reason = (F.when(F.col("_m_idx").isNull(), "no_membership")
              .when(F.col("_p_seq").isNull(), "outside_window")
              .otherwise("no_block"))
    return (flagged.filter(F.col("_c_seq").isNull())
            .select("seq", "key", "tx_index", reason.alias("reason")))


def block_fill_summary(correlated: DataFrame) -> DataFrame:
    """Per block: joined rows and transactions against the size it reports."""
    per_block = correlated.groupBy("block_hash").agg(
        F.min_by(F.struct("xblock.height", "xblock.n_tx"), "block_seq").alias("_xb"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("tx_index").alias("n_tx_matched"))
    per_tx = (correlated.groupBy("block_hash", "tx_seq")
              .agg(F.first("xtx.total_input").alias("ti"), F.first("xtx.fees").alias("fe"))
              .groupBy("block_hash")
              .agg(F.sum("ti").alias("total_input"), F.sum("fe").alias("fees")))
    return per_block.join(per_tx, "block_hash").select(
        "block_hash", F.col("_xb.height").alias("height"), F.col("_xb.n_tx").alias("n_tx"),
        "n_rows", "n_tx_matched", "total_input", "fees")


def confirmation_latency(correlated: DataFrame) -> DataFrame:
    """Seconds from each correlated record to its membership and mining times."""
    g = correlated.groupBy("tx_seq", "block_hash").agg(
        F.first("tx_index").alias("tx_index"),
        F.first("tx_ts").alias("tx_ts"),
        F.min("member_ts").alias("member_ts"),
        F.min_by("xblock.time", "block_seq").alias("_bt"))
    block_time = F.timestamp_seconds(F.col("_bt"))
    return g.select(
        "tx_seq", "tx_index", "block_hash", "tx_ts", "member_ts",
        block_time.alias("block_time"),
        (secs(F.col("member_ts")) - secs(F.col("tx_ts"))).alias("latency_s"),
        (secs(block_time) - secs(F.col("tx_ts"))).alias("mined_s"))


def first_confirmation(correlated: DataFrame) -> DataFrame:
    """Per record, the block of its earliest membership (smaller hash on ties)."""
    return correlated.groupBy("tx_seq").agg(
        F.min_by("block_hash", F.struct("member_ts", "block_hash")).alias("block_hash"))


def alert_confirmations(alerts: DataFrame, correlated: DataFrame) -> DataFrame:
    """Each alert with the block it was correlated into, if any."""
    first = first_confirmation(correlated)
    return (alerts.join(first, alerts["seq"] == first["tx_seq"], "left")
            .select("seq", "key", "severity", "total_input", "block_hash",
                    F.col("block_hash").isNotNull().alias("confirmed")))


def unconfirmed_pool_snapshot(typed: DataFrame, members: DataFrame) -> DataFrame:
    """Pending transactions at each full hour, as a sweep over hour deltas.

    Each transaction enters the pool at the first full hour at or after its
    first sighting and leaves at the first full hour at or after its first
    membership.  Per-hour entry and exit deltas are summed and accumulated
    over the hours, so no transaction is paired with every snapshot.
    """
    hour = 3600

    def ceil_hour(c):
        return F.ceil(F.unix_micros(c) / F.lit(hour * 1e6)).cast("bigint")

    first_seen = (typed.filter(F.col("x.tx_index").isNotNull())
                  .groupBy(F.col("x.tx_index").alias("tx_index"))
                  .agg(F.min("ts").alias("seen"),
                       F.min_by("x.total_input", "seq").alias("v")))
    first_member = (members.filter(F.col("tx_index").isNotNull())
                    .groupBy("tx_index").agg(F.min("ts").alias("placed")))
    life = first_seen.join(first_member, "tx_index", "left").select(
        ceil_hour(F.col("seen")).alias("enter"),
        ceil_hour(F.col("placed")).alias("leave"),
        "v")
    life = life.filter(F.col("leave").isNull() | (F.col("leave") > F.col("enter")))
    is_nan = F.col("v").isNotNull() & F.isnan("v")
    is_inf = F.col("v") == float("inf")
    is_num = F.col("v").isNotNull() & ~F.isnan("v") & ~is_inf
    deltas = life.select(
        F.explode(F.array(
            F.struct(F.col("enter").alias("h"), F.lit(1).alias("dn"),
                     F.when(is_num, F.col("v")).otherwise(0.0).alias("dv"),
                     F.when(is_num, 1).otherwise(0).alias("dk"),
                     F.when(is_nan, 1).otherwise(0).alias("dnan"),
                     F.when(is_inf, 1).otherwise(0).alias("dinf")),
            F.struct(F.col("leave").alias("h"), F.lit(-1).alias("dn"),
                     F.when(is_num, -F.col("v")).otherwise(0.0).alias("dv"),
                     F.when(is_num, -1).otherwise(0).alias("dk"),
                     F.when(is_nan, -1).otherwise(0).alias("dnan"),
                     F.when(is_inf, -1).otherwise(0).alias("dinf")),
        )).alias("d")).select("d.*").filter(F.col("h").isNotNull())
    per_hour = deltas.groupBy("h").agg(F.sum("dn").alias("dn"), F.sum("dv").alias("dv"),
                                       F.sum("dk").alias("dk"), F.sum("dnan").alias("dnan"),
                                       F.sum("dinf").alias("dinf"))
    bounds = typed.agg(
        F.ceil(F.unix_micros(F.min("ts")) / F.lit(hour * 1e6)).cast("bigint").alias("lo"),
        F.floor(F.unix_micros(F.max("ts")) / F.lit(hour * 1e6)).cast("bigint").alias("hi"))
    # A span without a full hour has no snapshot; ``sequence`` would count down.
    hours = bounds.where("lo <= hi").select(F.explode(F.sequence("lo", "hi")).alias("h"))
    # Hours before the first snapshot still carry entries; fold them in.
    everything = hours.join(per_hour, "h", "full").fillna(0, ["dn", "dv", "dk", "dnan", "dinf"])
    upto = Window.orderBy("h").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    acc = everything.select(
        "h",
        F.sum("dn").over(upto).alias("n_tx"),
        F.sum("dv").over(upto).alias("sum_v"),
        F.sum("dk").over(upto).alias("n_v"),
        F.sum("dnan").over(upto).alias("n_nan"),
        F.sum("dinf").over(upto).alias("n_inf"))
    total = (F.when(F.col("n_nan") > 0, F.lit(float("nan")))
             .when(F.col("n_inf") > 0, F.lit(float("inf")))
             .when(F.col("n_v") > 0, F.col("sum_v")))
    return (acc.join(hours, "h", "left_semi")
            .select(F.timestamp_seconds(F.col("h") * F.lit(hour)).alias("snapshot_ts"),
                    F.col("n_tx").cast("bigint").alias("n_tx"),
                    total.alias("total_input")))


def block_tx_coverage(blocks: DataFrame, typed: DataFrame) -> DataFrame:
    """Per block: listed transactions, and how many the typed stream ever saw.

    The earliest announcement of each block is used; repeated indexes in a
    list count once.  ``coverage`` is the seen share of the listed indexes.
    """
    first = blocks.groupBy("block_hash").agg(
        F.min_by(F.struct("seq", "x_block"), "seq").alias("_b"))
    listed = first.select("block_hash", F.col("_b.x_block.height").alias("height"),
                          F.col("_b.x_block.n_tx").alias("n_tx"),
                          F.explode(F.array_distinct("_b.x_block.tx_indexes")).alias("tx_index"))
    listed = listed.filter(F.col("tx_index").isNotNull())
    seen = (typed.select(F.col("x.tx_index").alias("tx_index"))
            .filter(F.col("tx_index").isNotNull()).distinct()
            .withColumn("_seen", F.lit(1)))
    marked = listed.join(seen, "tx_index", "left")
    return (marked.groupBy("block_hash")
            .agg(F.first("height").alias("height"), F.first("n_tx").alias("n_tx"),
                 F.count(F.lit(1)).alias("n_listed"),
                 F.count("_seen").alias("n_seen"))
            .withColumn("coverage", F.col("n_seen") / F.col("n_listed")))
