"""Top-1 per key as an aggregate.

``min``/``max`` over a struct whose leading fields are the sort keys picks one
whole row per group.  Unlike a window, the aggregate runs a partial step
before the shuffle, so a key holding a third of all rows still sends one row
per map task across the network.  Payload fields follow the sort keys, so
full ties are broken by the payload and the choice is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_last(c: Column) -> list[Column]:
    """Sort fields that order ascending with NULL after every value."""
    return [c.isNull(), c]


def first_per_number(items: str, number: str) -> Column:
    """The list ``items`` with only its first element of each ``number``; elements without one go."""
    return F.expr(f"filter({items}, (x, i) -> array_position(transform({items}, y -> y.{number}), x.{number}) = i + 1)")


def top1(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
         largest: bool = False, payload: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the one with the least (or greatest) ``order``.

    ``order`` lists the sort fields, most significant first.  With
    ``largest=False`` NULL sorts first in a field; wrap it with
    :func:`nulls_last` to put NULL last.  Returns ``keys`` plus ``payload``
    (default: every other column).
    """
    keys = list(keys)
    payload = [c for c in (payload or df.columns) if c not in keys]
    fields = [c.alias(f"__o{i}") for i, c in enumerate(order)]
    row = F.struct(*fields, *[F.col(c) for c in payload])
    pick = F.max(row) if largest else F.min(row)
    return (df.groupBy(*keys).agg(pick.alias("__w"))
              .select(*keys, *[F.col("__w").getField(c).alias(c) for c in payload]))
