"""Keep one row per key under a total order.

``dedup_latest`` keeps, per key (NULL matching NULL), the row with the
greatest version columns, then the first row in ascending order of every
remaining column (NULLs last).  The survivor is therefore the same on every
run and on any split of the input.

Plan shape: ``row_number() == 1`` over a key window.  Spark rewrites it into
a partial ``WindowGroupLimit`` before the shuffle and a final one after it,
so a hot key is cut to one row per map task before it crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def tie_break_order(df: DataFrame, skip: Sequence[str]) -> list[Column]:
    """Ascending, NULLs-last order over every column not in ``skip``.

    A struct sorts by being NULL (last), then field by field, so the order is
    total and easy to state in SQL.
    """
    order: list[Column] = []
    for fld in df.schema.fields:
        if fld.name in skip:
            continue
        if isinstance(fld.dataType, T.StructType):
            order.append(F.col(fld.name).isNull().asc())
            order.extend(F.col(f"{fld.name}.{sub.name}").asc_nulls_last()
                         for sub in fld.dataType.fields)
        else:
            order.append(F.col(fld.name).asc_nulls_last())
    return order


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
               rank_col: str = "_pick") -> DataFrame:
    """One row per key: the first under ``order``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(window))
              .where(F.col(rank_col) == 1)
              .drop(rank_col))


def dedup_latest(df: DataFrame, keys: Sequence[str],
                 latest: Sequence[str] = ("batch_id",)) -> DataFrame:
    """One row per key: greatest ``latest`` columns, then the tie-break."""
    order = [F.col(c).desc_nulls_last() for c in latest]
    order += tie_break_order(df, list(keys) + list(latest))
    return keep_first(df, keys, order)


def dedup_earliest(df: DataFrame, keys: Sequence[str],
                   version: str = "batch_id") -> DataFrame:
    """One row per key: smallest ``version``, then the tie-break."""
    order = [F.col(version).asc_nulls_last()]
    order += tie_break_order(df, list(keys) + [version])
    return keep_first(df, keys, order)
