"""Kafka source and sink for the same jobs, where the connector is installed.

The jobs take DataFrames, so a Kafka topic can stand in for a landed table:
the feed becomes ``(seq, ts, value)`` from the topic's offset, timestamp and
value, and typed records leave as ``(key, value)`` rows from
:func:`satflow.sources.sinks.keyed_records`.  The connector
(``spark-sql-kafka``) must be on the classpath; without it the source
raises at once with a clear message instead of failing inside a query.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def read_feed_stream(spark: SparkSession, servers: str, topic: str,
                     starting_offsets: str = "earliest") -> DataFrame:
    """Feed messages from a topic as ``(seq, ts, value)`` rows.

    ``seq`` combines partition and offset so that it is unique per message
    and replays of the same offset keep the same ``seq``.
    """
    try:
        raw = (spark.readStream.format("kafka")
               .option("kafka.bootstrap.servers", servers)
               .option("subscribe", topic)
               .option("startingOffsets", starting_offsets)
               .load())
    except AnalysisException as exc:
        raise RuntimeError(
            "the Kafka connector (spark-sql-kafka) is not on the classpath") from exc
    seq = F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")
    return raw.select(seq.alias("seq"), F.col("timestamp").alias("ts"),
                      F.col("value").cast("string").alias("value"))


def write_keyed_stream(keyed: DataFrame, servers: str, topic: str) -> DataStreamWriter:
    """A stream writer of ``(key, value)`` rows to a topic (start it with a checkpoint)."""
    return (keyed.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic))
