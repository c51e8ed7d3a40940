"""Re-quote replies as files in a folder: every brand's quote in them.

Replies differ in how deep they nest their quotes, and XPath in Spark gives no
row per element.  So each body is parsed once in a Python worker, in Arrow
batches; everything after that is column expressions.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewscope.functions.text import renewal_id, response_rn_raw
from renewscope.operators.spread import spread

FIELDS = {"brand": "brandID", "quote_reference": "quoteReference", "premium": "premium",
          "pncd_indicator": "pncdIndicator"}
PARSED = ("file_name string, problem string, quotes array<struct<" +
          ", ".join(f"{name}: string" for name in FIELDS) + ">>")


def quotes_in(body: str | None) -> tuple[str | None, list[dict]]:
    """What is wrong with a reply, if anything, and its quote elements in document order.

    Each quote has the trimmed text of its first element of each kind, at any
    depth; None when there is none.
    """
    try:
        root = ET.fromstring(body or "")
    except ET.ParseError:
        return "malformed", []
    elements = [e for e in root.iter() if isinstance(e.tag, str)]
    for e in elements:
        e.tag = e.tag.rpartition("}")[2]
    quotes = []
    for quote in root.iter("quote"):
        found = {name: quote.find(f".//{tag}") for name, tag in FIELDS.items()}
        quotes.append({name: None if e is None else "".join(e.itertext()).strip()
                       for name, e in found.items()})
    return (None if quotes else "no quote"), quotes


def reply_quotes(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quotes, rejects) of reply files given as ``file_name`` and ``body``.

    Quotes: one row per quote element, numbered from 1 in each file.  Rejects:
    one row per file without any, with its ``problem``: ``malformed`` or
    ``no quote``.  The parsed replies are read twice, so callers that want
    both keep ``parse_quotes`` of the documents.
    """
    return quotes_and_rejects(parse_quotes(documents))


def parse_quotes(documents: DataFrame) -> DataFrame:
    """Per file: its problem, if any, and the list of its quotes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.string()) for name in FIELDS]))
        for batch in batches:
            parsed = [quotes_in(body) for body in batch.column("body").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("file_name"), pa.array([p for p, _ in parsed], pa.string()),
                 pa.array([q for _, q in parsed], kind)], ["file_name", "problem", "quotes"])

    return spread(documents.select("file_name", "body"), "file_name").mapInArrow(run, PARSED)


def quotes_and_rejects(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quotes, rejects) of the result of ``parse_quotes``."""
    rows = parsed.select("file_name", F.posexplode("quotes").alias("at", "q"))
    quotes = rows.select(
        "file_name", (F.col("at") + 1).cast("int").alias("position"),
        renewal_id(response_rn_raw(F.col("file_name"))).alias("rn_submission"),
        F.col("q.brand").alias("brand"), F.col("q.quote_reference").alias("quote_reference"),
        F.col("q.premium").try_cast("decimal(12,2)").alias("premium"),
        F.col("q.pncd_indicator").alias("pncd_indicator"))
    return quotes, parsed.where("problem IS NOT NULL").select("file_name", "problem")
