"""Jobs that learn the normal pattern of the feed and its confirmations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from satflow.operators import models as M
from satflow.sources.tables import read_block_members, read_tx_typed


def volume_anomaly_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-second bars whose count or total input departs from the trailing hour."""
    return M.volume_anomaly_alerts(read_tx_typed(spark, tables_dir))


def confirmation_time_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted and actual waits until a block membership, with a held-out split."""
    return M.confirmation_time_model(read_tx_typed(spark, tables_dir),
                                     read_block_members(spark, tables_dir))
