"""Turns raw documents into token ids for training, in five stages.

Toxic documents, near copies and documents with benchmark passages go; personal
data gets pseudonyms; what is left is encoded.  Each stage takes all documents
that the one before it kept.  ``run`` stores the result of each stage, so that a
lost executor never costs more than one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewscope.llm import bpe, jobs, leaks, near, pseudonyms, toxicity
from renewscope.llm.batches import unused
from renewscope.session import stored
from renewscope.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that are probably not toxic; null and empty texts stay."""
    return toxicity.without_toxic(docs, read_table(spark, base, "labels"))


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number of its own for each row, and that column's name; stored, as a second reading could number them differently."""
    row_no = unused(docs, "row_no")
    return stored(docs.withColumn(row_no, F.monotonically_increasing_id()), "numbered"), row_no


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document, that of the lowest id, of each group sharing four fifths of its five-word shingles.

    Texts without words stay.  Of rows that repeat an id one stays, and a row without
    an id only if its whole group has none.
    """
    rows, row_no = numbered(docs)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row_no).alias("row_no"))
    groups = near.near_groups(rows.select(order.alias("row"), "text"), near.Similarity(part=80, whole=100, width=5), key="row")
    copies = groups.where("row.row_no <> component_id.row_no").select(F.col("row.row_no").alias(row_no))
    return rows.join(stored(copies, "copies"), row_no, "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    rows, row_no = numbered(docs)
    found = leaks.find_leaks(rows, read_table(spark, base, "benchmark"), key=row_no)
    return rows.join(stored(found.select(row_no).distinct(), "leaks"), row_no, "left_anti").select(*docs.columns)


def hide_private(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with pseudonyms in place of personal data."""
    return pseudonyms.pseudonymised(docs, jobs.pseudonym_key())


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The token ids of every document, in ``ids``."""
    return bpe.encode(docs.select("doc_id", "text"), jobs.tokenizer("word_bpe_49k.json")).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("private data", hide_private),
    ("token ids", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents under ``base``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
