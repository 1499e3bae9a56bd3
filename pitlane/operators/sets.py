"""Set-style operators over tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping duplicates."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def except_keys(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct keys of ``a`` that ``b`` does not hold (an anti join)."""
    return a.select(*keys).distinct().join(b.select(*keys), list(keys),
                                           "left_anti")


def first_by(df: DataFrame, col: str) -> DataFrame:
    """One row holding the smallest value of ``col``, NULL when empty.

    An aggregate rather than sort + limit, so it needs no shuffle of rows.
    """
    return df.agg(F.min(col).alias(col))


def null_safe_on(left: DataFrame, right: DataFrame,
                 keys: Sequence[str]) -> Column:
    """Join condition matching NULL keys to NULL keys."""
    cond = left[keys[0]].eqNullSafe(right[keys[0]])
    for k in keys[1:]:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond
