"""Address-level analytics over typed transactions.

Arrays are flattened with ``explode`` into narrow rows before any shuffle,
and every per-address aggregate has a map-side partial step, so the hot
address (one input address appears in about a tenth of transactions) is
combined inside each task before it reaches its reducer.  Distinct counts
are taken as a ``(addr, key)`` de-duplication first, which spreads the hot
address across reducers by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from satflow.session import written


def _address_values(lines: str) -> Column:
    """The (addr, value) pairs of an array of outputs; no other field is read."""
    return F.arrays_zip(F.col(f"{lines}.addr").alias("addr"), F.col(f"{lines}.value").alias("value"))


def first_records(typed: DataFrame, **lines: str) -> DataFrame:
    """Per transaction key, the address values of its smallest-seq record, by column name."""
    picked = typed.select("key", "seq", F.struct(*[
        _address_values(path).alias(name) for name, path in lines.items()]).alias("_r"))
    return picked.groupBy("key").agg(F.min_by("_r", "seq").alias("_r")).select("key", "_r.*")


def _each(firsts: DataFrame, lines: str) -> DataFrame:
    return firsts.select("key", F.explode(lines).alias("o")).select("key", "o.addr", "o.value")


def address_received_totals(typed: DataFrame) -> DataFrame:
    """Per output address: outputs paying it, distinct paying keys, BTC received."""
    outs = _each(first_records(typed, out="x.out"), "out")
    sums = outs.groupBy("addr").agg(F.count(F.lit(1)).alias("n_outputs"),
                                    F.sum("value").alias("received"))
    n_tx = outs.select("addr", "key").distinct().groupBy("addr").agg(
        F.count(F.lit(1)).alias("n_tx"))
    return sums.join(n_tx, "addr").select("addr", "n_outputs", "n_tx", "received")


def address_net_flow(typed: DataFrame) -> DataFrame:
    """Per address: BTC received by outputs, spent by inputs, net, and keys touching it."""
    firsts = first_records(typed, spent="x.inputs.prev_out", out="x.out")
    flows = (_each(firsts, "out").select("key", "addr", F.col("value").alias("recv"),
                                         F.lit(None).cast("double").alias("spend"))
             .unionByName(_each(firsts, "spent").filter(F.col("addr").isNotNull())
                          .select("key", "addr", F.lit(None).cast("double").alias("recv"),
                                  F.col("value").alias("spend"))))
    sums = flows.groupBy("addr").agg(
        F.coalesce(F.sum("recv"), F.lit(0.0)).alias("received"),
        F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spent"))
    n_tx = flows.select("addr", "key").distinct().groupBy("addr").agg(
        F.count(F.lit(1)).alias("n_tx"))
    return sums.join(n_tx, "addr").select(
        "addr", "received", "spent", (F.col("received") - F.col("spent")).alias("net"), "n_tx")


def double_spend_candidates(typed: DataFrame) -> DataFrame:
    """Previous outputs spent by two or more distinct transaction keys."""
    spends = typed.select("key", F.explode("x.inputs").alias("i")).select(
        "key", F.col("i.prev_out.tx_index").alias("prev_tx_index"),
        F.col("i.prev_out.n").alias("prev_n"))
    spends = spends.filter(F.col("prev_tx_index").isNotNull() & F.col("prev_n").isNotNull())
    distinct = spends.distinct()
    counts = (distinct.groupBy("prev_tx_index", "prev_n")
              .agg(F.count(F.lit(1)).alias("n_spenders"))
              .filter(F.col("n_spenders") >= 2))
    # Only conflicting outputs collect their spenders; that list is the answer.
    return (distinct.join(counts, ["prev_tx_index", "prev_n"], "left_semi")
            .groupBy("prev_tx_index", "prev_n")
            .agg(F.count(F.lit(1)).alias("n_spenders"),
                 F.array_sort(F.collect_list("key")).alias("keys")))


def _input_addresses_per_record(typed: DataFrame) -> DataFrame:
    """Each record's distinct non-null input addresses, one row each."""
    addrs = F.array_distinct(F.filter(F.col("x.inputs.prev_out.addr"), lambda a: a.isNotNull()))
    return typed.select("seq", "ts", F.explode(addrs).alias("addr"))


def heavy_hitter_addresses(typed: DataFrame, share: float = 0.01) -> DataFrame:
    """Input addresses listed by at least ``share`` of all records.

    Counts are exact: per-record distinct addresses, then a grouped count
    with a map-side partial aggregate.
    """
    per_addr = (_input_addresses_per_record(typed)
                .groupBy("addr").agg(F.count(F.lit(1)).alias("approx_count")))
    records = typed.select(F.count(F.lit(1))).scalar()
    return per_addr.filter(F.col("approx_count") >= F.lit(share) * records)


def distinct_addresses_by_window(typed: DataFrame, width: str = "1 minute",
                                 rsd: float = 0.01) -> DataFrame:
    """Input addresses per window: exact count and HyperLogLog++ distinct estimate."""
    addrs = typed.select("ts", F.explode("x.inputs.prev_out.addr").alias("addr")).filter(
        F.col("addr").isNotNull())
    g = addrs.groupBy(F.window("ts", width).alias("w")).agg(
        F.count(F.lit(1)).alias("n_inputs"),
        F.approx_count_distinct("addr", rsd).alias("_d"))
    return g.select(F.col("w.start").alias("window_start"), "n_inputs",
                    F.least(F.col("_d"), F.col("n_inputs")).alias("approx_distinct"))


def fee_quantiles_by_window(typed: DataFrame, width: str = "1 minute",
                            accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile fee rate (satoshi per byte) per window."""
    rate = F.col("x.fees") * F.lit(100000000.0) / F.col("x.size")
    rated = typed.filter(F.col("x.fees").isNotNull() & ~F.isnan("x.fees")
                         & (F.col("x.size") > 0)).select("ts", rate.alias("r"))
    g = rated.groupBy(F.window("ts", width).alias("w")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("r", [0.5, 0.9], accuracy).alias("_q"))
    return g.select(F.col("w.start").alias("window_start"), "n",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def top_fee_transactions(typed: DataFrame, k: int = 5, width: str = "10 seconds",
                         salt: int = 16) -> DataFrame:
    """The ``k`` highest-fee records per window (ties: smaller seq first).

    Two-phase top-k: each window is split into ``salt`` slices by a hash of
    seq, the top ``k`` of each slice survive, and the final ranking sees at
    most ``k * salt`` rows per window, however crowded the window is.
    """
    recs = typed.filter(F.col("x.fees").isNotNull() & ~F.isnan("x.fees")).select(
        F.window("ts", width).start.alias("window_start"), "seq", "key",
        F.col("x.fees").alias("fees"))
    recs = recs.withColumn("_slice", F.pmod(F.xxhash64("seq"), F.lit(salt)))
    rank_in = Window.partitionBy("window_start", "_slice").orderBy(F.desc("fees"), "seq")
    survivors = recs.withColumn("_r", F.row_number().over(rank_in)).filter(F.col("_r") <= k)
    rank = Window.partitionBy("window_start").orderBy(F.desc("fees"), "seq")
    return (survivors.withColumn("rank", F.row_number().over(rank))
            .filter(F.col("rank") <= k)
            .select("window_start", F.col("rank").cast("int").alias("rank"), "seq", "key",
                    "fees"))


def relay_volume(typed: DataFrame) -> DataFrame:
    """Per relaying node: records, distinct hashes, total input and share of records."""
    v = F.col("x.total_input")
    clean = F.when(v.isNotNull() & ~F.isnan(v), v)
    recs = typed.select(F.col("x.relayed_by").alias("relayed_by"), "key", clean.alias("v"))
    sums = recs.groupBy("relayed_by").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.coalesce(F.sum("v"), F.lit(0.0)).alias("total_input"))
    hashes = (recs.select("relayed_by", "key").distinct()
              .groupBy("relayed_by").agg(F.count("key").alias("n_hashes")))
    joined = sums.join(hashes, sums["relayed_by"].eqNullSafe(hashes["relayed_by"]), "left")
    records = typed.select(F.count(F.lit(1))).scalar()
    return joined.select(
        sums["relayed_by"], "n_records",
        F.coalesce(F.col("n_hashes"), F.lit(0)).cast("bigint").alias("n_hashes"),
        "total_input",
        (F.col("n_records") / records).alias("share"))


def address_statements(typed: DataFrame, slice_width: str = "1 minute") -> DataFrame:
    """Each address's account: one row per record that touched it, with the balance after it.

    A transaction counts once, by its record with the smallest ``seq``.  Amounts are
    decimals of whole satoshis; one that is null, not finite or too large for them
    counts as zero and in ``n_unknown``.

    An address that is in most records would make one endless window.  Its
    account is therefore cut into slices of time: balances run within a slice, on top of
    the total of all slices before it.
    """
    lines = {name: _address_values(path).alias(name)
             for name, path in {"paid": "x.out", "taken": "x.inputs.prev_out"}.items()}
    once = (typed.select("key", "seq", "ts", *lines.values()).groupBy("key")
            .agg(F.min_by(F.struct("seq", "ts", *lines), "seq").alias("r")).select("key", "r.*"))

    def side(name: str, spent: bool) -> Column:
        moved = F.transform(name, lambda m: F.struct(m["addr"].alias("addr"), m["value"].alias("value"),
                                                     F.lit(spent).alias("spent")))
        return F.coalesce(moved, F.array().cast("array<struct<addr:string,value:double,spent:boolean>>"))

    moves = (once.select("key", "seq", "ts", F.inline(F.concat(side("paid", False), side("taken", True))))
             .filter(F.col("addr").isNotNull() & (F.col("addr") != "null"))
             .withColumns({"slice": F.window("ts", slice_width).start,
                           "btc": F.expr("try_cast(value AS decimal(28, 8))")}))

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0).cast("decimal(38, 8)"))

    def side_total(spent: bool) -> Column:
        return total(F.when(F.col("spent") == spent, F.col("btc")))

    rows = written(
        moves.groupBy("addr", "slice", "seq", "ts", "key").agg(
            side_total(False).alias("received"), side_total(True).alias("spent"),
            F.count_if(F.col("btc").isNull()).alias("n_unknown"),
            total(F.when(F.col("spent"), -F.col("btc")).otherwise(F.col("btc"))).alias("change")), "moves")
    earlier = Window.partitionBy("addr").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    opening = (rows.groupBy("addr", "slice").agg(F.sum("change").alias("change"))
               .select("addr", "slice", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("opening")))
    so_far = (Window.partitionBy("addr", "slice").orderBy("ts", "seq")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("moved", F.sum("change").over(so_far)).join(opening, ["addr", "slice"])
            .select("addr", "seq", "ts", "key", "received", "spent", "n_unknown",
                    # Sums of two full-width decimals would lose their last digits.
                    (F.col("opening").cast("decimal(36, 8)") + F.col("moved").cast("decimal(36, 8)"))
                    .cast("decimal(38, 8)").alias("balance")))
