"""Nearest-in-time matching on an equality key.

Spark has no as-of join, and a plain inequality join would be a nested loop.
Every match here keeps an equality key (submission, brand, ...), so the
candidates meet by hash or sort-merge join and a top-1 aggregate keeps the
nearest.  A candidate on the wrong side in time is not excluded: its gap is
replaced by a large penalty, so it is only a fallback.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewscope.operators.top1 import top1

# Gap, in seconds, given to a candidate on the wrong side in time.
WRONG_SIDE_GAP = 9_999_999


def gap_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``; negative gaps become the penalty."""
    gap = F.unix_seconds(end.cast("timestamp")) - F.unix_seconds(start.cast("timestamp"))
    return F.when(gap < 0, F.lit(WRONG_SIDE_GAP).cast("bigint")).otherwise(gap)


def nearest(left: DataFrame, right: DataFrame, on: Column, left_id: Sequence[str],
            gap: Column, tie_break: Sequence[Column] = (), farthest: bool = False,
            how: str = "inner") -> DataFrame:
    """For each ``left_id`` row, the ``right`` row with the least (or greatest) gap.

    ``on`` must contain an equality between the two sides.  ``gap`` is any
    expression over both sides; ``tie_break`` orders equal gaps (ascending).
    With ``how="left"`` left rows without a candidate are kept with NULLs.
    Returns the left and right columns plus ``gap_seconds``.
    """
    joined = left.join(right, on, how).withColumn("gap_seconds", gap)
    order = [F.col("gap_seconds") if not farthest else -F.col("gap_seconds"), *tie_break]
    return top1(joined, list(left_id), order)
