"""Period totals and competition ranking.

Totals are aggregated before any ranking, so the ranking window sees one row
per competitor and period rather than one per result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.session import fresh_folder


def period_totals(fact: DataFrame, keys: Sequence[str], *more: Column) -> DataFrame:
    """Per group: starts, points (double, NULL if all NULL), wins, podiums, and
    ``more`` aggregates."""
    pos = F.col("position")
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("race_starts"),
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count_if(pos == 1).alias("number_of_wins"),
        F.count_if(pos.between(1, 3)).alias("number_of_podiums"),
        *more,
    )


def rank_within(df: DataFrame, partition: Sequence[str],
                order: Sequence[Column], name: str = "standing") -> DataFrame:
    """Competition rank (1, 2, 2, 4) within each partition."""
    window = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.rank().over(window))


def standing_order() -> list[Column]:
    """Points descending (NULL totals last), then wins descending."""
    return [F.col("total_points").desc_nulls_last(),
            F.col("number_of_wins").desc_nulls_last()]


def global_rank(df: DataFrame, score: str, name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Competition rank of every row by ``score`` descending (NULLs last).

    A window without a partition would pull every row into one task.
    Instead rows are range-partitioned on the score (equal scores land in
    the same range), ranked locally within each range, and shifted by the
    number of rows in all higher ranges, which a tiny per-range count gives.
    The ranges are stored first: range boundaries are sampled anew each time
    a plan runs, and ranks and counts must come from the same ones.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, F.col(score).desc_nulls_last())
                .withColumn("_range", F.spark_partition_id()))
    path = fresh_folder(df.sparkSession, "ranges")
    ranged.write.parquet(path)
    ranged = df.sparkSession.read.schema(ranged.schema).parquet(path)
    local = ranged.withColumn(
        "_local", F.rank().over(Window.partitionBy("_range")
                                .orderBy(F.col(score).desc_nulls_last())))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    # One row per range: a bounded, tiny side of the join.
    return (local.join(F.broadcast(offsets.select("_range", "_offset")), "_range")
                 .withColumn(name, (F.col("_local") + F.col("_offset")).cast("int"))
                 .drop("_range", "_local", "_offset"))
