"""Stored driver standings, and what each batch changed in them.

``gold.driver_totals`` holds each driver's totals per partition of the session
fact.  A batch replaces only the totals of the partitions it touched; a season's
figures are sums over its partitions.  Standings of the seasons concerned are then
computed anew, compared with the stored ones, and the differences recorded in
``gold.standings_changes``, before the new standings take the old ones' place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.operators.ranking import period_totals, rank_within, standing_order
from pitlane.plans.standings import DRIVER_COLUMNS
from pitlane.sources.lakehouse import Lakehouse, parts_predicate

GOLD, TOTALS, STANDINGS, CHANGES = "gold", "driver_totals", "driver_standings", "standings_changes"
PARTITION = ["season", "key_bucket"]
KEYS = ["season", "driver_id"]
#: Reported figures and the standings columns they come from.
FIGURES = {"standing": "standing", "starts": "race_starts", "points": "total_points", "wins": "number_of_wins"}
COLUMNS = ["batch_id", *KEYS, *(f"{side}_{name}" for name in FIGURES for side in ("old", "new"))]


def stored_standings(lakehouse: Lakehouse, seasons: list[int]) -> DataFrame:
    """Driver standings of some seasons from the stored totals and dimension."""
    sums = ["race_starts", "total_points", "number_of_wins", "number_of_podiums"]
    totals = (lakehouse.read(GOLD, TOTALS).where(F.col("season").isin(seasons)).groupBy(*KEYS)
              .agg(*[F.sum(c).alias(c) for c in sums]))
    drivers = lakehouse.read(GOLD, "dim_drivers").select("driver_id", "driver_name", "nationality")
    return rank_within(totals.join(drivers, "driver_id"), ["season"], standing_order()).select(*DRIVER_COLUMNS)


def differences(old: DataFrame, new: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Drivers of a season who are new or gone, or whose starts, wins or points
    differ; a changed rank alone is none."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*KEYS, F.lit(True).alias(f"in_{name}"),
                         *[F.col(c).alias(f"{name}_{f}") for f, c in FIGURES.items()])
    points = F.coalesce(F.abs(F.col("new_points") - F.col("old_points")) >= tolerance,
                        F.col("new_points").isNull() != F.col("old_points").isNull())
    differs = (F.col("in_old").isNull() | F.col("in_new").isNull() | points
               | (F.col("new_starts") != F.col("old_starts")) | (F.col("new_wins") != F.col("old_wins")))
    return side(new, "new").join(side(old, "old"), KEYS, "full_outer").where(differs).drop("in_old", "in_new")


def _with_recorded(recorded: DataFrame, found: DataFrame) -> DataFrame:
    """One row per driver and season for a batch that was loaded more than once:
    the figures before its first run and after its last."""
    first = recorded.select(*KEYS, F.struct(*[c for c in COLUMNS[3:]]).alias("a"))
    last = found.select(*KEYS, F.struct(*[c for c in COLUMNS[3:]]).alias("b"))
    return first.join(last, KEYS, "full_outer").select(*KEYS, *[
        F.when(F.col("a" if c.startswith("old") else "b").isNull(), F.col("b" if c.startswith("old") else "a")[c])
        .otherwise(F.col("a" if c.startswith("old") else "b")[c]).alias(c) for c in COLUMNS[3:]])


def update(lakehouse: Lakehouse, batch_id: str, parts: dict[int, set], withdrawn: bool = False) -> None:
    """Bring totals and standings up to date after ``batch_id`` changed the given
    partitions of the fact (seasons and their buckets) and some drivers.

    Loading a batch again adds no change where nothing differs.  A withdrawn batch
    has none left.
    """
    if parts:
        fact = lakehouse.read(GOLD, "fact_session_result").where(parts_predicate(parts))
        lakehouse.overwrite_partitions(period_totals(fact, [*PARTITION, "driver_id"]), GOLD, TOTALS, PARTITION,
                                       parts if withdrawn else None)
    if not lakehouse.exists(GOLD, TOTALS) or not lakehouse.exists(GOLD, "dim_drivers"):
        return
    # A driver who becomes known, or unknown, changes every season of theirs.
    known = lakehouse.read("bronze", "drivers").where(F.col("batch_id") == batch_id)
    concerned = lakehouse.read(GOLD, TOTALS).join(
        known.select(F.col("driverId").alias("driver_id")), "driver_id", "left_semi").select("season").distinct()
    seasons = sorted(set(parts) | {r[0] for r in concerned.collect()})
    if not seasons:
        return
    new = stored_standings(lakehouse, seasons)
    old = lakehouse.read_or_none(GOLD, STANDINGS)
    old = new.limit(0) if old is None else old.where(F.col("season").isin(seasons))
    if withdrawn:
        if lakehouse.exists(GOLD, CHANGES):
            lakehouse.replace_partition(lakehouse.read(GOLD, CHANGES).limit(0), GOLD, CHANGES, "batch_id", batch_id)
    else:
        found = differences(old, new)
        if lakehouse.exists(GOLD, CHANGES):
            found = _with_recorded(lakehouse.read(GOLD, CHANGES).where(F.col("batch_id") == batch_id), found)
        lakehouse.write(found.withColumn("batch_id", F.lit(batch_id)).select(*COLUMNS), "staging", CHANGES)
        lakehouse.replace_partition(lakehouse.read("staging", CHANGES), GOLD, CHANGES, "batch_id", batch_id)
    lakehouse.write(new, "staging", STANDINGS)
    if lakehouse.exists(GOLD, STANDINGS):
        kept = lakehouse.read(GOLD, STANDINGS).where(~F.col("season").isin(seasons))
        new = kept.unionByName(lakehouse.read("staging", STANDINGS))
    lakehouse.write(new, GOLD, STANDINGS)
