"""Pricing-log arrivals: a restartable streaming count of what has landed.

The pricing log is read as a file stream.  Each micro-batch is reduced to one
row per (day, message kind, correlation id) with its message count and first
and last insert time, and written under its batch id.  A rerun of a batch
after a failure rewrites the same folder, and the stream's checkpoint
records which batches are done, so no message is lost or counted twice.
Late rows for an old day simply add to that day.  The report is a batch
roll-up of the stored partials, so distinct quotes are counted exactly.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP = ["date_created", "message_kind"]


def _write_partial(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        part = (batch.groupBy(*GROUP, "correlation_id")
                .agg(F.count(F.lit(1)).alias("n_messages"),
                     F.min("insert_timestamp").alias("first_insert"),
                     F.max("insert_timestamp").alias("last_insert")))
        part.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
    return write


def start_arrivals_watch(spark: SparkSession, source: str, schema, out_dir: str,
                         checkpoint: str, available_now: bool = True):
    """Start the stream over ``source``: a folder of log files, or one file.

    New files landing in the folder are picked up by later triggers.
    """
    # Spark streams folders only.  A pattern that fits just this name takes a file as well,
    # and the days that a log is partitioned by are still found below the parent folder.
    parent, slash, name = source.rstrip("/").rpartition("/")
    reader = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 100)
              .option("basePath", parent or slash or "."))
    stream = (reader.parquet(f"{parent}{slash}{{{name}}}")
              .select(*GROUP, "correlation_id", "insert_timestamp"))
    writer = (stream.writeStream.foreachBatch(_write_partial(out_dir))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    return writer.start()


def arrivals_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Messages and quotes received so far per (day, message kind)."""
    parts = spark.read.parquet(out_dir)
    return (parts.groupBy(*GROUP)
            .agg(F.sum("n_messages").cast("bigint").alias("n_messages"),
                 F.count_distinct("correlation_id").alias("n_quotes"),
                 F.min("first_insert").alias("first_insert"),
                 F.max("last_insert").alias("last_insert")))


def pricing_log_arrivals(spark: SparkSession, source: str, work_dir: str) -> DataFrame:
    """Run the watch to the end of what has landed and return the report.

    ``work_dir`` is a shared folder; the stream's checkpoint and partials have
    a sub-folder there for each source, so that a later call resumes the watch.
    """
    schema = spark.read.parquet(source).schema
    run = f"{work_dir.rstrip('/')}/arrivals-{hashlib.sha256(source.encode()).hexdigest()[:16]}"
    q = start_arrivals_watch(spark, source, schema, f"{run}/partials", f"{run}/checkpoint")
    q.awaitTermination()
    return arrivals_report(spark, f"{run}/partials")
