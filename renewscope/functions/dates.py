"""Date handling: calendar keys, day-first text and completed years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first text: one or two digits for day and month, four for the year.
DAY_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def key_to_date(key: Column | str) -> Column:
    """Calendar key ``yyyymmdd`` (int) to a date; invalid keys give NULL."""
    key = F.col(key) if isinstance(key, str) else key
    return F.try_to_date(key.cast("string"), "yyyyMMdd")


def parse_day_first(text: Column | str) -> Column:
    """Trimmed ``d/M/yyyy`` text naming a real date, else NULL (ISO text too)."""
    text = F.col(text) if isinstance(text, str) else text
    t = F.trim(text)
    return F.when(t.rlike(DAY_FIRST_PATTERN), F.try_to_date(t, "d/M/yyyy"))


def completed_years(start: Column | str, end: Column | str) -> Column:
    """Whole years from ``start`` to ``end``.

    The year difference, minus one when the (month, day) of ``end`` comes
    before that of ``start``; so a 29 February birthday is reached on 1 March
    in common years.  NULL when either date is NULL.
    """
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    not_reached = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start)))
    return (F.year(end) - F.year(start) - F.when(not_reached, 1).otherwise(0)).cast("int")


# The look-back rules below are SQL text: they are used inside lambda
# expressions over list elements, which are cheapest to build as SQL.

def within_years_sql(event: str, effective: str, years: int) -> str:
    """``event + years >= effective``: no upper bound, so future events count."""
    return f"add_months({event}, {12 * years}) >= {effective}"


def months_since_floor_sql(effective: str, event: str) -> str:
    """Floored months from ``event`` to ``effective``."""
    return f"floor(months_between({effective}, {event}, false))"
