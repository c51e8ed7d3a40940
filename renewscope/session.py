"""Spark session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC wall-clock, AQE on (skew splitting and
# partition coalescing), and ANSI-safe string-to-date handling done explicitly.
# The jobs build plans of several thousand column expressions; capturing the
# Python call site of each one (DataFrame debugging) costs several JVM round
# trips per expression, so it is off.
JOB_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Nested-row steps (array look-backs, exploded entities) cost far more CPU
    # per byte than flat ones, so a small shuffle is not merged into a single
    # task; large shuffles are still sized by the advisory partition size.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "renewscope", extra: dict | None = None,
                  driver_memory: str | None = "8g") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    On a cluster, pass ``master=None`` to keep what ``spark-submit`` chose and
    size ``shuffle_partitions`` to the data (about 128-256 MB per partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(JOB_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if driver_memory:
        conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
    return conf_dir


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables that the driver and all executors see.

    It is the checkpoint folder.  Where none is set, a local session gets a
    temporary one; on a cluster that would be a different folder on each
    machine, so the job stops instead.
    """
    found = checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return checkpoint_dir(spark).rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table in the shared folder and read back.

    It cuts the lineage as a checkpoint does, and keeps columns apart, so that
    later steps read only those they use.
    """
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a frame that several branches of a job reuse.

    The frame is written to the shared checkpoint folder and read back, so a
    lost executor does not force the upstream parsing and joins to rerun.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
