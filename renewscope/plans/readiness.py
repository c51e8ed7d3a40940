"""Data readiness: are the logs loaded far enough for the reports to run?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def readiness_check(logs: dict[str, DataFrame], since: Column) -> DataFrame:
    """Per log: row count, newest insert, whether it has rows and is newer than ``since``."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows"),
                    F.max("insert_timestamp").alias("newest"))
             .select(F.lit(name).alias("table_name"), "n_rows", "newest")
             for name, df in logs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "n_rows", "newest",
                      (F.col("n_rows") > 0).alias("has_rows"),
                      F.coalesce(F.col("newest") > since, F.lit(False)).alias("ready"))


def late_messages(logs: dict[str, DataFrame]) -> DataFrame:
    """Messages filed under a day earlier than the day they were inserted.

    The correlation band allows one day of drift, so these are the messages
    a report may miss.
    """
    parts = []
    for name, df in logs.items():
        insert_date = F.to_date("insert_timestamp")
        parts.append(df.filter(F.col("date_created") < insert_date).select(
            F.lit(name).alias("table_name"), "message_id", "quote_reference", "date_created",
            insert_date.alias("insert_date"),
            F.datediff(insert_date, F.col("date_created")).alias("days_late")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cohort_is_empty(cohort: DataFrame) -> bool:
    """True when a cohort has no rows (reads at most one row)."""
    return cohort.limit(1).count() == 0
