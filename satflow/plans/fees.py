"""Jobs on what transactions pay: fee rates by size, odds of confirmation, records without totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from satflow.functions.bands import size_band
from satflow.operators.routing import route_by_size, threshold_alerts
from satflow.session import run_dir
from satflow.sources.tables import read_block_members, read_tx_typed
from satflow.streaming.jobs import start_alert_logs, write_alert_log

# Lower edges of the fee-rate brackets, in satoshi per byte; below 1 is a bracket of its own.
RATES = [1, 2, 4, 8, 16, 32, 64, 128, 256, 512, 1024]

# Waits for which the odds are told, in minutes.
WAITS = [10, 30, 60]


def _rated(typed: DataFrame) -> DataFrame:
    """Records with their fee rate ``r`` in satoshi per byte; those without one are left out."""
    fees = F.col("x.fees")
    return typed.filter(fees.isNotNull() & ~F.isnan(fees) & (F.col("x.size") > 0)).withColumn("r", fees * 100000000 / F.col("x.size"))


def fee_rate_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per size band and hour, the fee rate that a tenth, half and nine tenths of records stay below."""
    rates = _rated(route_by_size(read_tx_typed(spark, tables_dir)))
    told = rates.groupBy("category", F.date_trunc("hour", "ts").alias("hour_start")).agg(
        F.count("*").alias("n"), F.percentile_approx("r", [0.1, 0.5, 0.9], 10000).alias("p"))
    return told.select("category", "hour_start", "n", *[F.col("p")[i].alias(f"p{q}") for i, q in enumerate((10, 50, 90))])


def fee_confirmation_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fee-rate bracket, the share of transactions that a block took within 10, 30 and 60 minutes.

    Transactions first seen in the last hour of the block log are left out, since
    their fate is not known yet.
    """
    members = read_block_members(spark, tables_dir)
    first = (read_tx_typed(spark, tables_dir).filter(F.col("x.tx_index").isNotNull())
             .groupBy(F.col("x.tx_index").alias("tx_index"))
             .agg(F.min_by(F.struct("ts", F.struct("x.fees", "x.size").alias("x")), "seq").alias("t")).select("tx_index", "t.*"))
    placed = members.groupBy("tx_index").agg(F.min("ts").alias("placed"))
    # One value, broadcast to all transactions.
    known = F.broadcast(members.agg((F.max("ts") - F.expr(f"INTERVAL {max(WAITS)} MINUTES")).alias("known")))
    rated = _rated(first).join(known, F.col("ts") <= F.col("known")).join(placed, "tx_index", "left")
    bracket = F.coalesce(F.array_max(F.filter(F.array(*map(F.lit, RATES)), lambda edge: edge <= F.col("r"))), F.lit(0))

    def share(minutes: int) -> Column:
        return F.count_if(F.col("placed") <= F.col("ts") + F.expr(f"INTERVAL {minutes} MINUTES")) / F.count("*")

    return rated.groupBy(bracket.alias("min_rate")).agg(
        F.count("*").alias("n"), *[share(m).alias(f"share_{m}m") for m in WAITS])


def with_totals(typed: DataFrame) -> DataFrame:
    """Records with totals and fee worked out anew where one of them is missing, and ``old`` for those."""
    def total(amounts: str) -> Column:
        # Left to right, as normalization adds them up: the order decides the size band.
        return F.aggregate(F.coalesce(amounts, F.array().cast("array<double>")), F.lit(0.0), lambda a, v: a + v)

    old = F.col("x.total_input").isNull() | F.col("x.total_output").isNull() | F.col("x.fees").isNull()
    told = typed.withColumns({"old": old, "paid": total("x.inputs.prev_out.value"), "got": total("x.out.value")})
    new = (F.col("x").withField("total_input", F.col("paid")).withField("total_output", F.col("got"))
           .withField("fees", F.col("paid") - F.col("got")))
    return told.withColumn("x", F.when(F.col("old"), new).otherwise(F.col("x"))).drop("paid", "got")


def upgrade_old_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old records with their totals and band, after all records and the missed alerts have been written."""
    base = run_dir(spark, "upgrade_old_records")
    with_totals(read_tx_typed(spark, tables_dir)).write.parquet(f"{base}/typed")
    old = spark.read.parquet(f"{base}/typed").filter("old")
    start_alert_logs(spark, f"{base}/alerts")
    write_alert_log(threshold_alerts(old), f"{base}/alerts", "upgrade")
    return old.select("seq", "key", "x.total_input", "x.total_output", "x.fees",
                      size_band(F.col("x.total_input")).alias("category"))
