"""Schema-driven clean-up of nested rows.

Walks a StructType and builds one column expression: text leaves that are
empty, ``?`` or ``nan`` become NULL, arrays lose NULL elements and become
NULL when empty, and a struct whose fields are all NULL becomes NULL.
Named fields are kept even when empty (missing text becomes empty text).  Everything stays a Catalyst
expression (``transform``, ``filter``, ``when``), so it runs in codegen.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that counts as no value.
EMPTY_TEXT = ("", "?", "nan")


def _prune(c: Column, dtype: T.DataType, keep: Collection[str], name: str | None) -> Column:
    if name is not None and name in keep:
        return F.coalesce(c, F.lit("")) if isinstance(dtype, T.StringType) else c
    if isinstance(dtype, T.StringType):
        return F.when(~F.trim(c).isin(*EMPTY_TEXT), c)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(~F.isnan(c), c)
    if isinstance(dtype, T.ArrayType):
        inner = F.filter(F.transform(c, lambda e: _prune(e, dtype.elementType, keep, None)),
                         lambda e: e.isNotNull())
        return _bind(inner, lambda a: F.when(F.size(a) > 0, a))
    if isinstance(dtype, T.StructType):
        fields = [_prune(c.getField(f.name), f.dataType, keep, f.name).alias(f.name)
                  for f in dtype.fields]
        droppable = [f.name for f in dtype.fields if f.name not in keep]

        def keep_if_any(s: Column) -> Column:
            if _holds_kept(dtype, keep):
                return s
            empty = F.lit(True)
            for f in droppable:
                empty = empty & s.getField(f).isNull()
            return F.when(~empty, s)
        return F.when(c.isNotNull(), _bind(F.struct(*fields), keep_if_any))
    return c


def _holds_kept(dtype: T.DataType, keep: Collection[str]) -> bool:
    """True when a kept field sits anywhere inside a struct (it is never emptied)."""
    if isinstance(dtype, T.StructType):
        return any(f.name in keep or _holds_kept(f.dataType, keep) for f in dtype.fields)
    return False


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once (a one-element ``transform``).

    Referring to a built struct several times would copy its whole
    expression each time and grow the plan exponentially with nesting.
    """
    return F.get(F.transform(F.array(value), body), 0)


def prune_column(c: Column, dtype: T.DataType, keep: Collection[str] = ()) -> Column:
    """Pruned copy of a (nested) column; ``keep`` names fields never removed."""
    return _prune(c, dtype, set(keep), None)
