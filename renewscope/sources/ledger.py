"""A ledger of finished stages, so that a rerun starts where the last run stopped.

A stage is entered after it has written all its results, together with a
fingerprint of what it read.  It counts as finished only for that same input.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

ENTRY = "fingerprint string, results array<struct<label: string, n_rows: bigint, path: string>>"

Result = tuple[str, int, str]


def files_fingerprint(spark: SparkSession, path: str) -> str:
    """Changes whenever a file under ``path`` is added, removed or rewritten; reads no file's content."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
             .select(F.xxhash64("path", "length", "modificationTime").alias("file")))
    return "{} {}".format(*files.agg(F.count("*"), F.bit_xor("file")).first())


def combined(parts: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()


class Ledger:
    """The finished stages under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def results(self, stage: str, fingerprint: str) -> list[Result] | None:
        """What the stage wrote from the same input before; None if it has to run."""
        try:
            entry = self.spark.read.schema(ENTRY).parquet(f"{self.folder}/{stage}").first()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return [tuple(r) for r in entry.results] if entry and entry.fingerprint == fingerprint else None

    def enter(self, stage: str, fingerprint: str, results: list[Result]) -> None:
        entry = self.spark.createDataFrame([(fingerprint, results)], ENTRY)
        entry.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/{stage}")
