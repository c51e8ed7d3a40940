"""Token ids of a corpus in compact files, in ascending document order.

Each row of the Parquet dataset holds the ids of a run of documents as one
Simple-8b stream with its block offsets, and the documents' keys and lengths.
Parquet carries the rows, so the files lie in any store that Spark reaches, and
a task that is run again replaces its own file.  ``part`` numbers the ranges of
the key; within one, ``seq`` orders the rows and ``first`` is the number of ids
before a row.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from renewscope.llm.batches import Encoded, slices
from renewscope.llm.bpe import WordEncoder
from renewscope.llm.simple8b import pack, unpack

FIELDS = "part int, seq int, first long, total long, keys array<long>, lengths array<int>, words binary, offsets binary"


def write_ids(docs: DataFrame, tokenizer_json: str, end_id: int, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id``, and write the ids to ``path`` in ascending order of ``key``.

    A null text counts as empty and has the end id alone.  Rows with equal keys
    lie together; a null key comes first.
    """
    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_json)
        part, seq, first = TaskContext.get().partitionId(), 0, 0
        for batch in slices(batches, "text"):
            for start, ids, bounds in Encoded(batch.column("text"), encoder).groups():
                keys = batch.column("key").slice(start, len(bounds) - 1)
                ids = np.insert(ids, bounds[1:], end_id)
                words, offsets = pack(ids)
                row = {"part": part, "seq": seq, "first": first, "total": len(ids), "keys": keys.to_pylist(), "lengths": np.diff(bounds) + 1,
                       "words": words.astype("<u8").tobytes(), "offsets": offsets.astype("<i8").tobytes()}
                yield pa.RecordBatch.from_pylist([row], SCHEMA)
                seq, first = seq + 1, first + len(ids)

    ordered.mapInArrow(run, FIELDS).write.parquet(path)


SCHEMA = pa.schema({"part": pa.int32(), "seq": pa.int32(), "first": pa.int64(), "total": pa.int64(), "keys": pa.list_(pa.int64()),
                    "lengths": pa.list_(pa.int32()), "words": pa.binary(), "offsets": pa.binary()})


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray]]:
    """Each stored row with its ids."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            yield row, unpack(np.frombuffer(row["words"], "<u8"), np.frombuffer(row["offsets"], "<i8"), row["total"])


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ``write_ids``: key, start (ids of all documents before it) and ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids in rows_of(batches):
            bounds = np.concatenate([[0], np.cumsum(row["lengths"])])
            column = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([pa.array(row["keys"], pa.int64()), pa.array(row["start"] + bounds[:-1], pa.int64()), column], ["key", "start", "ids"])

    return placed(spark, path).mapInArrow(run, "key long, start long, ids array<int>")


def placed(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows with ``start``, the number of ids in all rows before them.

    Only the sums of the parts, one row for each file, pass through one task and
    are broadcast; the packed rows stay where they are read.
    """
    stored = spark.read.schema(FIELDS).parquet(path)
    sums = stored.groupBy("part").agg(F.sum("total").alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    return stored.join(F.broadcast(offsets), "part").withColumn("start", F.col("before") + F.col("first"))


def digests(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Read the files back: ``key``, start, n_tokens and ids_crc32 of each document.

    The checksum is the unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids in rows_of(batches):
            raw = memoryview(ids.astype("<u4").tobytes())
            bounds = np.concatenate([[0], np.cumsum(row["lengths"])])
            sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["keys"], pa.int64()), pa.array(row["start"] + bounds[:-1], pa.int64()), pa.array(row["lengths"], pa.int64()), pa.array(sums, pa.int64())],
                ["key", "start", "n_tokens", "ids_crc32"])

    return placed(spark, path).mapInArrow(run, "key long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("key", key)
