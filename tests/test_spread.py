"""Spreading rows before CPU-heavy per-row work."""

from __future__ import annotations

from pyspark.sql import functions as F

from renewscope.operators.spread import spread


def test_few_splits_are_spread_and_rows_kept(spark):
    df = spark.range(0, 1000, numPartitions=1).select(F.col("id").cast("string").alias("k"))
    out = spread(df, "k", partitions=4)
    assert out.rdd.getNumPartitions() == 4
    assert sorted(r.k for r in out.collect()) == sorted(r.k for r in df.collect())


def test_enough_splits_are_left_alone(spark):
    df = spark.range(0, 100, numPartitions=8).select(F.col("id").alias("k"))
    out = spread(df, "k", partitions=4)
    assert out is df


def test_odd_keys_survive(spark):
    # Repeated and NULL keys: hash partitioning keeps every row.
    rows = [("a",), ("a",), (None,), ("b",), (None,)]
    df = spark.createDataFrame(rows, "k string").coalesce(1)
    out = spread(df, "k", partitions=3)
    assert sorted(out.collect(), key=lambda r: (r.k is None, r.k or "")) == \
        sorted(df.collect(), key=lambda r: (r.k is None, r.k or ""))
