"""Season standings of drivers and constructors.

Plan: aggregate the fact per (season, competitor) first — a partial and a
final hash aggregate — then join the dimension, so the join and the ranking
window see one row per competitor and season rather than one per result.
Rows whose competitor has no dimension row vanish, as in an inner star join.
The ranking window is partitioned by season only after that reduction.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.operators.ranking import period_totals, standing_order, rank_within

DRIVER_COLUMNS = ["season", "driver_id", "driver_name", "nationality", "standing",
                  "race_starts", "total_points", "number_of_wins",
                  "number_of_podiums"]
CONSTRUCTOR_COLUMNS = ["season", "constructor_id", "constructor_name",
                       "nationality", "standing", "race_starts", "total_points",
                       "number_of_wins", "number_of_podiums"]


def driver_standings(fact: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per season and driver: rank by points then wins (1, 2, 2, 4)."""
    totals = period_totals(fact, ["season", "driver_id"])
    named = totals.join(drivers.select("driver_id", "driver_name", "nationality"),
                        "driver_id", "inner")
    return rank_within(named, ["season"], standing_order()).select(*DRIVER_COLUMNS)


def constructor_standings(fact: DataFrame, constructors: DataFrame) -> DataFrame:
    """Per season and constructor; every car entry counts as a start."""
    totals = period_totals(fact, ["season", "constructor_id"])
    named = totals.join(
        constructors.select("constructor_id", "constructor_name", "nationality"),
        "constructor_id", "inner")
    return (rank_within(named, ["season"], standing_order())
            .select(*CONSTRUCTOR_COLUMNS))


def both_standings(fact: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Driver and constructor standings in one table, from one pass over the fact:
    ``kind``, ``season``, ``id``, ``name``, ``nationality`` and the figures."""
    entrants = F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id"))
                                  for kind in ("driver", "constructor")]))
    totals = period_totals(fact.select("season", "position", "points", entrants), ["season", "kind", "id"])
    named = [table.select(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id"),
                          F.col(f"{kind}_name").alias("name"), "nationality")
             for kind, table in (("driver", drivers), ("constructor", constructors))]
    ranked = rank_within(totals.join(named[0].unionByName(named[1]), ["kind", "id"]), ["season", "kind"],
                         standing_order())
    return ranked.select("kind", "season", "id", "name", "nationality", "standing", "race_starts",
                         "total_points", "number_of_wins", "number_of_podiums")


def season_table(standings: DataFrame, season: int, id_col: str) -> DataFrame:
    """One season's table, ranks as computed over the whole field."""
    return (standings.where(F.col("season") == season)
                     .orderBy("standing", id_col))


def compare_drivers(standings: DataFrame, names: DataFrame | Iterable[str],
                    since: int) -> DataFrame:
    """Standings rows of the named drivers from ``since`` onward.

    ``names`` may be a list or a one-column DataFrame of driver names (a
    semi join, so the list can be as long as needed).  Ranks stay those of
    the whole field.
    """
    rows = standings.where(F.col("season") >= since)
    if isinstance(names, DataFrame):
        chosen = names.select(F.col(names.columns[0]).alias("driver_name")).distinct()
        rows = rows.join(chosen, "driver_name", "left_semi")
    else:
        rows = rows.where(F.col("driver_name").isin(list(names)))
    return rows.select(*DRIVER_COLUMNS).orderBy("season", "standing", "driver_id")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a named view SQL users can select from."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
