"""Tables stored by day and by key, so that one day or one key is found without reading the rest.

``write_day`` files a day's rows under its date and, inside it, under a hash
group of their key.  A reader that names the key opens the files of one group
only, and inside them Parquet's statistics skip to the key.

``LogTable`` keeps a message log partitioned by filing day and bucketed by
quote reference.  Jobs that join or group logs by reference need no shuffle of
them, and a day can be loaded again without touching the others.  Each bucket
of a day is a file, so ``log_buckets`` gives small logs few of them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A log gets a bucket for each of these, about what one task reads of a table.
BUCKET_BYTES = 128 * 2**20
MOST_BUCKETS = 64


def key_group(key: Column, groups: int) -> Column:
    """The hash group of a key, from 0; NULL keys are in group 0."""
    return F.coalesce(F.pmod(F.xxhash64(key), F.lit(groups)).cast("int"), F.lit(0))


def write_day(df: DataFrame, folder: str, run_date: dt.date, key: str, groups: int) -> None:
    """Store ``df`` as the rows of ``run_date``, in ``groups`` groups by ``key``; earlier rows of that day go."""
    rows = df.withColumn("key_group", key_group(F.col(key), groups))
    (rows.repartition(groups, "key_group").sortWithinPartitions("key_group", key).write.mode("overwrite")
     .partitionBy("key_group").parquet(f"{folder.rstrip('/')}/run_date={run_date:%Y-%m-%d}"))


def find_key(spark: SparkSession, folder: str, run_date: dt.date, key: str, value: str, groups: int) -> DataFrame:
    """The rows of one key on one day, from the files of its group only."""
    rows = spark.read.parquet(f"{folder.rstrip('/')}/run_date={run_date:%Y-%m-%d}")
    return rows.where((F.col("key_group") == key_group(F.lit(value), groups)) & (F.col(key) == value)).drop("key_group")


def _bytes_under(spark: SparkSession, path: str) -> int:
    """Size of all files under ``path``, 0 if there is no such path; reads no file's content."""
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    return files.agg(F.sum("length")).first()[0] or 0


def log_buckets(spark: SparkSession, folder: str, logs: Sequence[str]) -> int:
    """How many buckets the tables of the message logs stored under ``folder`` have.

    All have the same number, so that they join without a shuffle.  It follows
    the size of the largest of ``logs``, the paths that they are first loaded
    from, and is noted in ``folder``: days that are stored can't change it.
    Logs that were stored without a note have ``MOST_BUCKETS``.
    """
    note = f"{folder}/buckets"
    if _bytes_under(spark, note):
        return spark.read.parquet(note).first().buckets
    if _bytes_under(spark, folder):
        return MOST_BUCKETS
    largest = max(_bytes_under(spark, path) for path in logs)
    buckets = min(MOST_BUCKETS, largest // BUCKET_BYTES + 1)
    spark.range(1).select(F.lit(buckets).alias("buckets")).write.mode("append").parquet(note)
    return buckets


class LogTable:
    """A message log stored by ``date_created`` and bucketed by ``quote_reference``.

    ``folder`` holds the rows; the session's catalogue only points to it, under
    ``name``.  A new session finds the days that are there.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str, like: DataFrame, buckets: int = MOST_BUCKETS):
        self.spark, self.name, self.columns = spark, name, [c for c in like.columns if c != "date_created"]
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.schema)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({fields}) USING parquet PARTITIONED BY (date_created) "
                  f"CLUSTERED BY (quote_reference) SORTED BY (quote_reference) INTO {buckets} BUCKETS LOCATION '{folder}'")
        like.limit(0).write.mode("append").partitionBy("date_created").parquet(folder)  # the folder has to exist
        spark.catalog.recoverPartitions(name)
        self.buckets = buckets

    def load(self, messages: DataFrame) -> None:
        """Store ``messages``; the days that they are filed under are replaced as a whole, others stay.

        Rows are dealt by day and reference, so each bucket of a day is one file, sorted by reference.
        """
        rows = messages.select(*[f"`{c}`" for c in self.columns], "date_created")
        mode = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(mode)
        self.spark.conf.set(mode, "dynamic")
        try:
            rows.repartition("date_created", F.pmod(F.hash("quote_reference"), F.lit(self.buckets))).write.insertInto(self.name, overwrite=True)
        finally:
            self.spark.conf.set(mode, before)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)


def log_summary(logs: dict[str, DataFrame]) -> DataFrame:
    """Messages and distinct submissions per log and filing day."""
    counts = [df.groupBy("date_created").agg(F.count("*").alias("messages"), F.count_distinct("quote_reference").alias("submissions"))
              .select(F.lit(name).alias("log_name"), "date_created", "messages", "submissions") for name, df in logs.items()]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out
