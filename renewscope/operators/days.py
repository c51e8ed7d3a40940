"""Reading a message log for the filing days of a set of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def on_days_of(log: DataFrame, rows: DataFrame, day: str, before: int = 0, after: int = 0) -> DataFrame:
    """``log`` from the first to the last ``day`` of ``rows``, widened by some days.

    On a log partitioned by ``date_created`` only those days are opened,
    whichever way the log is joined afterwards.  ``rows`` is read once more
    for its days, so it should be stored or cheap.  No day, no messages.
    """
    span = rows.agg(F.date_sub(F.min(day), before).alias("first"), F.date_add(F.max(day), after).alias("last"))
    return log.filter(F.col("date_created").between(span.select("first").scalar(), span.select("last").scalar()))
