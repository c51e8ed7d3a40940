"""Response documents: XML bodies screened and read with Spark's XML functions.

A response file holds one re-quote reply.  Bodies may be truncated, fault
replies or lack the elements the audit needs, so every body is first screened
with ``from_xml`` in permissive mode; XPath only runs on well-formed bodies,
and a malformed one never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewscope.functions.text import new_business_id, renewal_id, response_rn_raw
from renewscope.operators.spread import spread

_SCREEN = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}

# Reply layout as far as the audit reads it: repeated quote elements with a
# brand, a nested new-business reference and the protected-NCD indicator.
QUOTE_SCHEMA = ("quotes STRUCT<quote: ARRAY<STRUCT<brandID: STRING, "
                "details: STRUCT<quoteReference: STRING>, pncdIndicator: STRING>>>, "
                "_corrupt_record STRING")

# Counts of pncdIndicator, quote and quoteReference elements and the text of the
# first quoteReference, in one XPath 1.0 expression.
_SUMMARY_XPATH = ("concat(count(//pncdIndicator), '\t', count(//quote), '\t', "
                  "count(//quoteReference), '\t', string((//quoteReference)[1]))")

# Most tasks that read a folder of documents, for each core.
TASKS_PER_CORE = 8

# First quoteReference element found by text search (works on broken bodies).
_REFERENCE_TEXT = r"<quoteReference(?:\s[^>]*)?>([^<]*)</quoteReference>"


def well_formed(body: Column) -> Column:
    """True when the body parses as XML."""
    return F.from_xml(body, "_corrupt_record STRING", _SCREEN)["_corrupt_record"].isNull()


def read_documents(spark, folder: str) -> DataFrame:
    """One row per file of a folder: ``file_name`` and whole ``body`` text (UTF-8).

    Spark's readers pass over files of no bytes at all, so these give no row.
    """
    # Spark deals a few dozen small files to each task; millions of files would be mostly task starts.
    files = (spark.read.format("binaryFile").load(folder)
             .coalesce(TASKS_PER_CORE * spark.sparkContext.defaultParallelism))
    return files.select(F.substring_index("path", "/", -1).alias("file_name"),
                        F.col("content").cast("string").alias("body"))


def reply_documents(responses: DataFrame) -> DataFrame:
    """Reply files as documents to store; their names hold the submission and the policy number."""
    name = F.col("file_name")
    return responses.select(F.lit("response").alias("kind"), renewal_id(response_rn_raw(name)).alias("submission"),
                            F.split_part(name, F.lit("."), F.lit(3)).alias("policy_number"), "file_name",
                            F.lit(None).cast("string").alias("request_id"), "body")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Per file: renewal id, new-business id, validity and number of quotes.

    Valid means well-formed with at least one ``pncdIndicator`` element, even
    an empty one.  The new-business id is the first ``quoteReference`` in
    document order, trimmed and normalised to the submission form.  Parsing
    is the costly part, so the files are spread over every core first.
    """
    responses = spread(responses.select("file_name", "body"), "file_name")
    # One XPath pass per well-formed body: counts and the first reference, joined by tabs.
    summary = F.when(F.col("__ok"), F.xpath_string("body", F.lit(_SUMMARY_XPATH)))
    parts = F.split(F.col("__s"), "\t", 4)
    valid = F.coalesce(F.col("__ok") & (parts.getItem(0).cast("int") > 0), F.lit(False))
    has_ref = parts.getItem(2).cast("int") > 0
    nb = F.when(valid & has_ref, new_business_id(F.trim(parts.getItem(3))))
    return (responses.select("file_name", "body", well_formed(F.col("body")).alias("__ok"))
            .select("file_name", "__ok", summary.alias("__s"))
            .select("file_name", renewal_id(response_rn_raw(F.col("file_name")))
                    .alias("rn_submission"), nb.alias("nb_submission"), valid.alias("valid"),
                    parts.getItem(1).cast("int").alias("n_quotes")))


def normalize_ids(responses: DataFrame) -> DataFrame:
    """Renewal and new-business ids of every file, normalised to submission form.

    The new-business reference is found by text search, so it is read even
    from a malformed body.
    """
    rn_raw = response_rn_raw(F.col("file_name"))
    found = F.col("body").rlike(_REFERENCE_TEXT)
    nb_raw = F.when(found, F.trim(F.regexp_extract("body", _REFERENCE_TEXT, 1)))
    return (responses.select("file_name", rn_raw.alias("rn_raw"), nb_raw.alias("nb_raw"))
            .select("file_name", "rn_raw", renewal_id(F.col("rn_raw")).alias("rn_submission"),
                    "nb_raw", new_business_id(F.col("nb_raw")).alias("nb_submission")))


def shred_quotes(responses: DataFrame) -> DataFrame:
    """One row per quote element of well-formed bodies, numbered from 1."""
    opts = dict(_SCREEN, nullValue="\u0000")
    parsed = responses.select("file_name", F.from_xml("body", QUOTE_SCHEMA, opts).alias("x"))
    parsed = parsed.filter(F.col("x._corrupt_record").isNull())
    q = parsed.select("file_name", F.posexplode("x.quotes.quote").alias("pos", "q"))
    return q.select("file_name", (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("q.brandID").alias("brand_id"),
                    F.trim(F.col("q.details.quoteReference")).alias("quote_reference"),
                    F.col("q.pncdIndicator").alias("pncd_indicator"))
