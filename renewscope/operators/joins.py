"""Joins of sides that both grow with the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def shuffle_join(left: DataFrame, right: DataFrame, on: str | Sequence[str] | Column,
                 how: str = "inner") -> DataFrame:
    """``left.join(right, on, how)`` by shuffle, whatever size Spark expects of a side.

    Spark spreads a file's size over its columns by their types.  A few plain
    columns of a log of nested rows then count as next to nothing, and millions
    of rows would be gathered on the driver to be broadcast.
    """
    return left.join(right.hint("merge"), on, how)
