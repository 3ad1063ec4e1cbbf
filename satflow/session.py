"""Session construction and the shared working folder.

Jobs that write intermediate tables, stream checkpoints or sink output put
them under the folder the cluster names in ``spark.checkpoint.dir``.  That
folder must be on shared storage (HDFS, S3, ABFS, ...) so that a lost
executor's work can be recomputed or re-read by another one.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: UTC session time (all stored times are UTC),
# adaptive execution for partition coalescing and skew splitting, Arrow for
# the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "satflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required: a machine-local fallback would lose
    data when an executor goes away.  Only a ``local[...]`` session without
    the setting gets a fresh folder of its own under the system temp folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example hdfs:///tmp/satflow) before running this job")
        path = tempfile.mkdtemp(prefix="satflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/satflow/{job}-{uuid.uuid4().hex[:12]}"


def written(frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written to the shared folder and read back.

    Later steps read the files, so neither a lost executor nor a long plan
    makes Spark repeat the work.  The files stay until the folder's owner
    clears it.
    """
    path = run_dir(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
