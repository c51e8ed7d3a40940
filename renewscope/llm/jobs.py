"""Runnable jobs: each takes a session and the folder of the input tables."""

from __future__ import annotations

import os
import secrets
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewscope.llm import alignment, bpe, filter_audit, id_files, languages, leaks, near, pseudonyms, reshard, token_counts, top_inner, toxicity
from renewscope.llm import secrets as secret_search
from renewscope.session import shared_folder
from renewscope.sources.tables import read_table

END_ID = 2
CONTEXT_TOKENS = 512
SHARDS = 24


def tokenizer(name: str, folder: str | None = None) -> str:
    """A tokenizer file's text, read on the driver and sent along with the tasks."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text()


def encode_decode(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.round_trip(read_table(spark, base, "documents"), tokenizer("word_bpe_49k.json"))


def count_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    return token_counts.token_counts(read_table(spark, base, "documents"), tokenizer("byte_bpe_50k.json"), CONTEXT_TOKENS)


def packed_ids(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents' token ids as packed files and return what the files hold for each document."""
    path = f"{shared_folder(spark)}/ids-{uuid.uuid4().hex}"
    id_files.write_ids(read_table(spark, base, "documents"), tokenizer("word_bpe_49k.json"), END_ID, path)
    return id_files.digests(spark, path)


def even_shards(spark: SparkSession, base: str) -> DataFrame:
    """Documents filed by source, moved to 24 shards of nearly equal bytes, as the shard files hold them."""
    docs = read_table(spark, base, "documents")
    moved = reshard.reshard(docs, F.pmod(F.crc32("source"), F.lit(SHARDS)), SHARDS)
    return moved.select("row.doc_id", "size", F.crc32(F.coalesce("row.text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
                        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share 85 of 100 four-word shingles, by chains of links."""
    return near.near_groups(read_table(spark, base, "documents"), near.Similarity(part=85, whole=100, width=4))


def pseudonym_key() -> str:
    """The secret in PSEUDONYM_KEY; without it, a new one that ends with the job."""
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(16)


def private_data(spark: SparkSession, base: str) -> DataFrame:
    """All documents with pseudonyms for personal data, and how many values were replaced."""
    return pseudonyms.pseudonymised(read_table(spark, base, "documents"), pseudonym_key(), count="n_replaced")


def find_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Keys, tokens and passwords in every document."""
    return secret_search.find_secrets(read_table(spark, base, "documents"))


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labelled ones."""
    return toxicity.toxicity(read_table(spark, base, "documents"), read_table(spark, base, "labels"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark passages that occur in documents, whole or slightly edited."""
    return leaks.find_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten highest inner products for every hundredth vector against all vectors."""
    return top_inner.top_inner(read_table(spark, base, "embeddings"), F.col("vec_id") % 100 == 0)


def audit_filters(spark: SparkSession, base: str) -> DataFrame:
    """What five text filters remove from each language's documents, in every order."""
    return filter_audit.filter_audit(read_table(spark, base, "documents"), read_table(spark, base, "labels"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learnt from those that state one."""
    return languages.languages(read_table(spark, base, "documents"))


def aligned_tokens(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer match in every document."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return alignment.alignment(read_table(spark, base, "documents"), tokenizer("byte_bpe_50k.json"), model)
