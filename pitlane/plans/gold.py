"""Gold: the star schema.

``fact_session_result`` holds one row per season, round, session type,
driver and constructor; ``dim_races``, ``dim_drivers`` and
``dim_constructors`` give descriptive context, drivers and constructors with
a region derived from their nationality.

Join strategy is left to Spark: dimension sides are broadcast when their
size (estimated from the scan, re-measured by adaptive execution) is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffled otherwise, so nothing
is broadcast on faith.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.functions.flags import outcome_flags
from pitlane.functions.text import title_case
from pitlane.operators.sets import union_by_name

FACT_COLUMNS = ["constructor_id", "date", "driver_id", "grid", "laps", "number",
                "points", "position", "position_text", "round", "season",
                "status", "session_type", "is_win", "is_podium", "has_points"]
FACT_KEYS = ["driver_id", "constructor_id", "season", "round", "session_type"]
RACE, SPRINT = "RACE", "SPRINTS"


def nationality_region_lookup(regions: DataFrame) -> DataFrame:
    """Title-cased nationality → region; conflicting regions keep the
    smallest in text order, repeated rows collapse."""
    return (regions.select(title_case("nationality").alias("nationality"),
                           "region")
                   .where(F.col("nationality").isNotNull())
                   .groupBy("nationality").agg(F.min("region").alias("region")))


def dim_races(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Each silver race with its circuit's name, locality and country.

    Races whose circuit is NULL or unknown have no row; a circuit may serve
    many races.
    """
    c = circuits.select("circuit_id", "circuit_name", "locality", "country")
    return (races.join(c, "circuit_id", "inner")
                 .select("season", "round", "race_name", "race_date",
                         "circuit_name", "locality", "country"))


def _with_region(df: DataFrame, lookup: DataFrame) -> DataFrame:
    return df.join(lookup, "nationality", "left")


def dim_constructors(constructors: DataFrame, lookup: DataFrame) -> DataFrame:
    return (_with_region(constructors, lookup)
            .select("constructor_id", "constructor_name", "nationality", "region"))


def dim_drivers(drivers: DataFrame, lookup: DataFrame) -> DataFrame:
    return (_with_region(drivers, lookup)
            .select("driver_id", "driver_name", "date_of_birth", "nationality",
                    "region"))


def session_rows(silver: DataFrame, session_type: str) -> DataFrame:
    """Silver results or sprints as fact rows of one session type."""
    keep = [c for c in FACT_COLUMNS
            if c not in ("session_type", "is_win", "is_podium", "has_points")]
    extra = [c for c in ("created_timestamp", "updated_timestamp")
             if c in silver.columns]
    return (silver.select(*keep, *extra)
                  .withColumn("session_type", F.lit(session_type)))


def fact_session_result(results: DataFrame, sprints: DataFrame) -> DataFrame:
    """Race and sprint results stacked, with outcome flags."""
    stacked = union_by_name(session_rows(results, RACE), session_rows(sprints, SPRINT))
    flagged = outcome_flags(stacked)
    extra = [c for c in ("created_timestamp", "updated_timestamp")
             if c in flagged.columns]
    return flagged.select(*FACT_COLUMNS, *extra)
