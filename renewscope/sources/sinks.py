"""Writing results: named tables and dated CSV reports.

Every write replaces only what the run owns: a table's folder for the run
date or a report folder named with the date, so rerunning a day is idempotent and other days are untouched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _day(run_date: dt.date) -> str:
    return run_date.strftime("%Y-%m-%d")


def publish_table(df: DataFrame, folder: str, name: str, run_date: dt.date) -> str:
    """Write ``df`` as table ``name`` under its run date, replacing that date only.

    The date's own folder is overwritten, so a rerun without rows leaves none behind.
    """
    path = f"{folder.rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(f"{path}/run_date={_day(run_date)}")
    return path


def read_published(spark, folder: str, name: str, run_date: dt.date) -> DataFrame:
    """The rows a run date published to table ``name``."""
    return read_day(spark, f"{folder.rstrip('/')}/{name}", run_date)


def write_report(df: DataFrame, folder: str, name: str, run_date: dt.date,
                 order_by: str | None = None) -> str:
    """Write a headed CSV report ``<name>_<yyyy-mm-dd>``; a rerun replaces it.

    Sorting happens only here, at the sink.
    """
    path = f"{folder.rstrip('/')}/{name}_{_day(run_date)}"
    out = df.orderBy(F.col(order_by).asc_nulls_last()) if order_by else df
    out.write.mode("overwrite").option("header", True).csv(path)
    return path


def read_day(spark, folder: str, run_date: dt.date) -> DataFrame:
    """What ``folder`` holds for one run date."""
    return spark.read.parquet(f"{folder.rstrip('/')}/run_date={_day(run_date)}")
