"""Shows how text filters work together, in every order in which they can be applied.

The documents of each part of a corpus are counted by the set of filters they
fail.  For five filters that leaves at most 32 counts a part, whatever the size
of the corpus, and all else follows from them.  Each set of filters has a removal
game: how many documents fail any filter of the set.  Its Hart-Mas-Colell
potential gives every filter's Shapley value; differences between sets give what
a filter removes when it follows others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"  # short, repetitive, shouting, symbols, copy
COUNTS = ["docs", "good", "toxic"]
AUDIT = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def text_failures(docs: DataFrame, key: str, text: str, part: str) -> DataFrame:
    """Per document: id, part, a digest of its text, and the filters A to D that it fails as bits of ``failed``.

    A: under 200 words; B: fewer than half of the words are distinct; C: over 3 % of
    the characters are A to Z; D: one of the symbols #$%&*| occurs.
    """
    body = F.coalesce(text, F.lit(""))
    words = docs.select(F.col(key).alias("id"), F.coalesce(part, F.lit("")).alias("part"), body.alias("body"),
                        F.array_remove(F.split(body, r"[\x20\x09-\x0D]+"), "").alias("words"))
    number, distinct = F.size("words"), F.size(F.array_distinct("words"))
    capitals = F.length(F.regexp_replace("body", "[^A-Z]+", ""))
    fails = [number < 200, 100 * distinct < 50 * number, 100 * capitals.cast("long") > 3 * F.length("body").cast("long"), F.col("body").rlike(r"[#$%&*|]")]
    return words.select("id", "part", F.unhex(F.sha2("body", 256)).alias("digest"), bits(fails).alias("failed"))


def bits(conditions: list[Column]) -> Column:
    """The conditions as one number; the first is the lowest bit."""
    return sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(conditions)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """Documents, good ones and toxic ones by part and by the set of filters failed.

    Filter E fails if a document with a lower id has the same text.  Copies are
    counted per text before they meet, so a text that fills a third of the corpus is
    a few rows by then.  A document without an id neither is nor has such a copy.
    """
    tags = labels.groupBy(F.col(key).alias("id")).agg(*[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(t) for c, t in (("quality", "good"), ("toxic", "toxic"))])
    rows = text_failures(docs, key, text, part).join(tags, "id", "left").fillna(False, ["good", "toxic"])
    alike = ["digest", "part", "failed", "good", "toxic"]
    rows = rows.groupBy("id", *alike).agg(F.count("*").alias("rows"))
    texts = rows.groupBy(*alike).agg(F.sum("rows").alias("rows"), F.sum(F.when(F.col("id").isNotNull(), F.col("rows"))).alias("named"),
                                     F.min("id").alias("first"), F.min_by("rows", "id").alias("of_first"))
    lowest = F.min("first").over(Window.partitionBy("digest"))
    texts = texts.select(*alike[1:], "rows", (F.coalesce("named", F.lit(0)) - F.when(F.col("first") == lowest, F.col("of_first")).otherwise(0)).alias("copies"))
    copy = 1 << FILTERS.index("E")
    split = F.explode(F.array(F.struct("failed", (F.col("rows") - F.col("copies")).alias("docs")), F.struct((F.col("failed") + copy).alias("failed"), F.col("copies").alias("docs"))))
    texts = texts.select("part", "good", "toxic", split.alias("cell"))
    tally = lambda condition: F.sum(F.when(condition, F.col("cell.docs")).otherwise(0))
    return texts.groupBy("part", F.col("cell.failed").alias("failed")).agg(tally(F.lit(True)).alias("docs"), tally(F.col("good")).alias("good"), tally(F.col("toxic")).alias("toxic"))


def potentials(removed: list[int], scale: int) -> list[int]:
    """The potential of each set of filters, times ``scale``, from what each set removes.

    Sets are numbers whose bits are the filters.  A potential is what the set removes
    plus the potentials of the sets with one filter less, divided by the set's size.
    ``scale``, a common multiple of all sizes, keeps it whole.
    """
    out = [0]
    for coalition in range(1, len(removed)):
        smaller = [out[coalition ^ (1 << i)] for i in range(coalition.bit_length()) if coalition >> i & 1]
        out.append((scale * removed[coalition] + sum(smaller)) // len(smaller))
    return out


def orders(failed: np.ndarray, counts: np.ndarray, filters: str = FILTERS) -> Iterator[tuple]:
    """For every order and step: what the filter at that step does; ``counts`` has the COUNTS of each set in ``failed``."""
    size, every = len(filters), (1 << len(filters)) - 1
    gone = ((failed[:, None] & np.arange(every + 1)) > 0).T.astype(np.int64) @ counts  # COUNTS that each set of filters removes
    removed, good, toxic = gone.T.tolist()
    scale, total = math.lcm(*range(1, size + 1)), int(counts[:, 0].sum())
    potential = potentials(removed, scale)
    for order in permutations(range(size)):
        before = 0
        for step, i in enumerate(order, 1):
            after, others = before | 1 << i, every ^ 1 << i
            taken = removed[after] - removed[before]
            yield ("".join(filters[j] for j in order), step, total - removed[after], taken, removed[1 << i] - taken, removed[every] - removed[others],
                   good[after] - good[before], toxic[after] - toxic[before], (potential[every] - potential[others]) * (math.factorial(size) // scale))
            before = after


def filter_audit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """One row for each part, order of the filters A to E, and step of that order.

    Columns: part, filter_order, step; kept and removed (documents after and at this
    step), redundant (fail this filter but went before), unique_fails (fail this filter
    only), good_lost and toxic_lost (removed here and labelled so), and shapley (what
    the filter removes, summed over all orders).  A null part counts as the empty one,
    a null text as empty; repeated rows count each time; no documents give no rows.
    """
    def audit(names: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = orders(rows["failed"].to_numpy(), rows[COUNTS].to_numpy())
        return pd.DataFrame([(*names, *row) for row in found], columns=[f.split()[0] for f in AUDIT.split(", ")])

    return failure_counts(docs, labels, key, text, part).groupBy("part").applyInPandas(audit, AUDIT)
