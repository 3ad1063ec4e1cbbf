"""Batch and stream scans of the stored tables.

Every table lives as ``<tables_dir>/<name>.parquet``.  Scans use the fixed
schemas from :mod:`satflow.schemas`, so Parquet column pruning (including
nested fields) and filter pushdown apply, and a streaming scan can start
before any data exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from satflow.schemas import TABLE_SCHEMAS


def utc_instant(col: str) -> Column:
    """A wall-clock ``timestamp_ntz`` column read as UTC, whatever the session zone."""
    return F.expr(f"CAST(convert_timezone('UTC', current_timezone(), {col}) AS TIMESTAMP)")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch scan of one table, with its fixed schema when it has one."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, on any storage that Spark can read, is a single file."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(target) and files.getFileStatus(target).isFile()


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of one table (new files are picked up as they land).

    The table may be a folder of Parquet files or a single Parquet file; a
    single file is matched by a glob under its folder.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    if _is_file(spark, path):
        return reader.option("basePath", tables_dir).parquet(path + "*")
    return reader.parquet(path)


def read_tx_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tx_feed")


def read_tx_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tx_typed")


def read_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "blocks")


def read_block_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "block_members")


def read_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "events")
