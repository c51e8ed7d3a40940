"""Spread rows over every core before CPU-heavy per-row work.

A table stored as a few large files or row groups is scanned by a few tasks,
and everything fused into the scan stage (XML parsing, for one) runs on those
few cores.  Hash-partitioning on a unique key gives every core a share and is
deterministic, so a retried task rebuilds exactly its own rows.  Inputs that
are already split at least as finely are left as they are, so a large table
is not shuffled for nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """``df`` hash-partitioned on ``key`` when it has fewer splits than cores."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= n:
        return df
    return df.repartition(n, key)
