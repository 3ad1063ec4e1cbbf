"""Record sinks: Avro files, keyed records, one destination per route.

Avro is written through Spark's Avro file format, named by its class so it
works whether or not the ``avro`` short name is registered.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AVRO_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"

# Record times keep their microseconds in JSON values.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_avro(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store records as Avro files (the registry-free form of Avro publishing)."""
    df.write.mode(mode).format(AVRO_CLASS).save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO_CLASS).load(path)


def record_text(*columns: str) -> Column:
    """The named columns as one JSON text, from which :func:`restored` makes them again."""
    return F.to_json(F.struct(*columns), JSON_OPTIONS)


def restored(frame: DataFrame, schema: T.StructType, value: str = "value") -> DataFrame:
    """``frame`` with ``record``, a struct of the columns that the text in ``value`` was made from.

    Nothing is lost on the way: not NaN and infinite numbers, nor nulls, empty
    lists and microseconds.
    """
    return frame.withColumn("record", F.from_json(value, schema, JSON_OPTIONS))


def keyed_records(df: DataFrame, key: str) -> DataFrame:
    """``(key, value)`` rows with the whole record as JSON: the shape a
    Kafka sink takes, keyed by transaction hash or block hash."""
    return df.select(F.col(key).cast("string").alias("key"), record_text(*df.columns).alias("value"))


# Folders over which the keys of a destination are dealt.
KEY_PARTS = 16


def _key_part(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(KEY_PARTS)).cast("int")


def publish_keyed(records: DataFrame, path: str, mode: str = "error") -> None:
    """Write records to a destination that is read by their ``key``.

    All records of a key lie in one ``part`` folder, so a reader of one key opens no
    other; none replaces another.  The rows of a part are written together,
    unless they are too many for one task.
    """
    parted = records.withColumn("part", _key_part(F.col("key")))
    parted.hint("rebalance", "part").write.mode(mode).partitionBy("part").parquet(path)


def read_keyed(spark: SparkSession, path: str, key: str | None = None) -> DataFrame:
    """All records of a keyed destination, or those of one key."""
    found = spark.read.parquet(path)
    if key is not None:
        found = found.where((F.col("part") == _key_part(F.lit(key))) & (F.col("key") == key))
    return found.drop("part")


# The six size bands, each with its own destination.
BANDS = [1, 2, 3, 4, 5, 6]


def ensure_destinations(spark: SparkSession, path: str, schema: T.StructType, column: str,
                        routes: Iterable[str | int]) -> None:
    """Create an empty destination for every route that has none yet; never touch one that exists."""
    fields = [f for f in schema.fields if f.name != column]
    empty = spark.createDataFrame([], T.StructType(fields))
    for route in routes:
        empty.write.mode("ignore").parquet(f"{path}/{column}={route}")


def write_by_route(routed: DataFrame, path: str, column: str, routes: Iterable[str | int],
                   mode: str = "overwrite") -> None:
    """One destination folder per route (``column=route``), empty ones included.

    One pass writes every route that has records; the others get an empty
    destination, so that consumers of any route find its table.
    """
    routed.write.mode(mode).partitionBy(column).parquet(path)
    ensure_destinations(routed.sparkSession, path, routed.schema, column, routes)


def ensure_band_destinations(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty destination for every band that has none yet."""
    ensure_destinations(spark, path, schema, "category", BANDS)


def write_by_band(routed: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One destination folder per band (``category=N``), six in all."""
    write_by_route(routed, path, "category", BANDS, mode)
