"""Data-quality checks: NULL profiles and duplicate keys.

Both are single aggregations, so they run as partial + final hash
aggregates and read only the columns they need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """NULL count of every column, one row per column.

    Returns ``table_name, column_name, null_count, row_count``.  A struct
    column counts only when the struct itself is NULL.  One pass over the
    table computes all counts; the wide row is then unpivoted.
    """
    counts = [F.count_if(F.col(c).isNull()).alias(f"n{i}")
              for i, c in enumerate(df.columns)]
    wide = df.agg(F.count(F.lit(1)).alias("row_count"), *counts)
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
        for i, c in enumerate(df.columns)])
    return (wide.select(F.lit(table_name).cast("string").alias("table_name"),
                        F.inline(pairs), "row_count")
                .select("table_name", "column_name", "null_count", "row_count"))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys seen more than once, with their ``count``; NULLs group together."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def duplicate_versions(df: DataFrame, keys: Sequence[str],
                       version: str = "batch_id") -> DataFrame:
    """Keys landing more than once: rows, distinct versions, distinct values.

    ``versions`` counts distinct rows after ignoring ``version``, so 1 means
    pure repeats.  Counted with a two-level aggregation (distinct rows first),
    which stays partial-aggregated even when one key is very hot.
    """
    others = [c for c in df.columns if c not in keys and c != version]
    per_value = (df.groupBy(*keys, *others)
                   .agg(F.count(F.lit(1)).alias("_rows"),
                        F.collect_set(version).alias("_versions")))
    per_key = (per_value.groupBy(*keys)
                        .agg(F.sum("_rows").alias("rows"),
                             F.size(F.array_distinct(F.flatten(
                                 F.collect_list("_versions")))).cast("long")
                             .alias("batches"),
                             F.count(F.lit(1)).alias("versions")))
    return per_key.where(F.col("rows") > 1)


def require_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any listed column is NULL."""
    if not cols:
        return df
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def null_counts(cols: Sequence[str], required: Sequence[str]) -> list:
    """NULL counts per column over all rows and over those with the required
    columns, as aggregates that a write can observe."""
    kept = F.lit(True)
    for c in required:
        kept = kept & F.col(c).isNotNull()
    return [F.count_if(F.col(c).isNull() & among).alias(f"{stage} {c}")
            for stage, among in (("before_filter", F.lit(True)), ("after_filter", kept)) for c in cols]


def cleaning_report(nulls: dict[str, int], landing: DataFrame, cleaned: DataFrame, keys: Sequence[str],
                    required: Sequence[str], silver_keys: Sequence[str]) -> DataFrame:
    """NULL counts and duplicate keys before and after cleaning.

    Rows ``stage, check, column_name, value``: ``before_filter`` and
    ``after_filter`` NULL counts per landing column, as :func:`null_counts` found
    them, and the number of keys seen more than once before the dedup and in the
    cleaned table (0 when the dedup holds).
    """
    rows = [(*name.split(" ", 1), value) for name, value in nulls.items()]
    counted = landing.sparkSession.createDataFrame(rows, "stage string, column_name string, value long").select(
        "stage", F.lit("null_count").alias("check"), "column_name", "value")

    def dup_count(df, k, stage):
        return (duplicate_keys(df, k).agg(F.count(F.lit(1)).alias("value"))
                .select(F.lit(stage).alias("stage"), F.lit("duplicate_keys").alias("check"),
                        F.lit(",".join(k)).alias("column_name"), "value"))

    return (counted.unionByName(dup_count(require_keys(landing, required), list(keys), "before_dedup"))
                   .unionByName(dup_count(cleaned, list(silver_keys), "after_dedup")))
