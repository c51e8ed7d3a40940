"""Slot pivot: long rows, or a list in each row, into a fixed set of named column groups.

Each row is labelled with every slot it fits (a row may fit two), the
labels are exploded, and one aggregate with explicit pivot values keeps,
per key and slot, the least row by a given order.  That is a single
shuffle on the key, with map-side partial aggregation, instead of one join
per slot.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def slot_pivot(df: DataFrame, keys: Sequence[str], slots: dict[str, Column],
               order: Sequence[Column], fields: Sequence[str]) -> DataFrame:
    """Wide table: for each slot name, ``<slot>_<field>`` columns.

    ``slots`` maps a slot name to the predicate a row must meet.  When
    several rows fit a slot, the one with the least ``order`` is used whole;
    an empty slot gives NULLs.
    """
    labels = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in slots.items()]),
                      lambda x: x.isNotNull())
    rows = df.select(*keys, F.explode(labels).alias("__slot"),
                     F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)],
                              *[F.col(f) for f in fields]).alias("__row"))
    wide = rows.groupBy(*keys).pivot("__slot", list(slots)).agg(F.min("__row"))
    out = [f"`{k}`" for k in keys]
    out += [f"`{name}`.`{f}` AS `{name}_{f}`" for name in slots for f in fields]
    return wide.selectExpr(*out)


def list_slots(df: DataFrame, items: str, slots: dict[str, Callable[[Column], Column]],
               fields: dict[str, Sequence[str]]) -> DataFrame:
    """``df`` with ``<slot>_<field>`` columns from the list ``items`` of each row, without a shuffle.

    ``slots`` maps a slot name to the predicate an element must meet; the
    first that does is used whole, and an empty slot gives NULLs.
    """
    found = df.withColumns({f"__{name}": F.get(F.filter(items, fits), 0) for name, fits in slots.items()})
    return found.select(*df.columns, *[F.col(f"__{name}.{f}").alias(f"{name}_{f}")
                                       for name in slots for f in fields[name]])
