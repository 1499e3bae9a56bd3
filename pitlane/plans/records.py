"""Records, points scales and checks of what races were classified as."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.operators.ranking import period_totals, rank_within, standing_order
from pitlane.operators.sets import null_safe_on
from pitlane.plans.gold import RACE, SPRINT

SESSION = ["season", "round", "session_type"]
#: Points for the first places of a session in the seasons since 2010 and 2022.
MODERN_POINTS = {RACE: [25, 18, 15, 12, 10, 8, 6, 4, 2, 1], SPRINT: [8, 7, 6, 5, 4, 3, 2, 1]}


def rescored_championships(fact: DataFrame, drivers: DataFrame,
                           scale: dict[str, list[int]] | None = None) -> DataFrame:
    """Every season's driver table as landed and under one points scale.

    ``scale`` gives the points of the first places per session type; all other
    places score nothing.  Landed and new points are summed in one aggregation.
    """
    scored = F.lit(0)
    for kind, points in (scale or MODERN_POINTS).items():
        place = F.col("position").between(1, len(points)) & (F.col("session_type") == kind)
        scored = F.when(place, F.get(F.array(*map(F.lit, points)), F.col("position") - 1)).otherwise(scored)
    keys = ["season", "driver_id"]
    totals = period_totals(fact, keys, F.sum(scored.cast("long")).alias("rescored_points"))
    named = totals.join(drivers.select("driver_id", "driver_name"), "driver_id")
    ranked = rank_within(rank_within(named, ["season"], standing_order()), ["season"],
                         [F.desc("rescored_points"), F.desc("number_of_wins")], "rescored_standing")
    return ranked.select(*keys, "driver_name", "standing", "rescored_points", "rescored_standing",
                         (F.col("standing") - F.col("rescored_standing")).alias("places_gained"))


def constructor_head_to_head(races: DataFrame) -> DataFrame:
    """How often each of two constructors had the better best finisher, by season.

    A constructor is cut to its best place in a race before constructors meet, which
    they do inside their race.  Where ``races`` come in the order of the calendar, a
    pair's races are mostly summed up before they are moved.
    """
    best = (races.where(F.col("constructor_id").isNotNull())
                 .groupBy("season", "round", "constructor_id").agg(F.min("position").alias("best")))
    field = best.groupBy("season", "round").agg(
        F.collect_list(F.struct(F.col("constructor_id").alias("constructor_a"), F.col("best").alias("a"))).alias("a"),
        F.collect_list(F.struct(F.col("constructor_id").alias("constructor_b"), F.col("best").alias("b"))).alias("b"))
    met = (field.select("season", "b", F.inline("a")).toDF("season", "others", "constructor_a", "a")
                .select("season", "constructor_a", "a", F.inline("others")).where("constructor_a < constructor_b"))
    return met.groupBy("season", "constructor_a", "constructor_b").agg(
        F.count(F.lit(1)).alias("races_together"),
        F.count_if(F.col("a").isNotNull() & (F.col("b").isNull() | (F.col("a") < F.col("b")))).alias("a_ahead"),
        F.count_if(F.col("b").isNotNull() & (F.col("a").isNull() | (F.col("b") < F.col("a")))).alias("b_ahead"))


def dashboard_totals(fact: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Totals by season, driver's region and constructor's region, with every
    subtotal; a left-out column is NULL, an unknown region ``Unknown``.

    Rows are summed per driver and constructor first.  Distinct ids are counted by
    bringing each id's rows together once, so that they are listed under every
    subtotal, and repeats dropped, where they are; only counts move after that.
    """
    keys = ["season", "driver_id", "constructor_id"]
    totals = period_totals(fact, keys)
    for kind, table in (("driver", drivers), ("constructor", constructors)):
        region = table.select(f"{kind}_id", F.col("region").alias(f"{kind}_region"))
        totals = totals.join(region, f"{kind}_id", "left").fillna("Unknown", [f"{kind}_region"])
    groups = ["season", "driver_region", "constructor_region"]
    level = [*groups, "left_out"]
    subtotals = F.array(*[F.struct(
        *[(F.col(c) if c in kept else F.lit(None).cast(totals.schema[c].dataType)).alias(c) for c in groups],
        F.lit(",".join(c for c in groups if c not in kept)).alias("left_out"))
        for n in range(len(groups) + 1) for kept in combinations(groups, n)])
    sums = ["race_starts", "number_of_wins", "number_of_podiums", "total_points"]
    found = totals.groupBy(*groups).agg(*[F.sum(c).alias(c) for c in sums])
    found = found.select(F.inline(subtotals), *sums).groupBy(*level).agg(*[F.sum(c).alias(c) for c in sums])
    for kind in ("driver", "constructor"):
        ids = totals.select(f"{kind}_id", *groups).repartition(f"{kind}_id")
        counts = (ids.select(f"{kind}_id", F.inline(subtotals)).distinct()
                     .groupBy(*level).agg(F.count(f"{kind}_id").alias(f"{kind}s")))
        found = found.join(counts, null_safe_on(found, counts, level)).select(found["*"], f"{kind}s")
    return found.select(
        *groups, F.col("race_starts").alias("entries"), "drivers", "constructors", F.col("number_of_wins").alias("wins"),
        F.col("number_of_podiums").alias("podiums"), F.coalesce("total_points", F.lit(0.0)).alias("total_points"))


def record_progression(races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Who raised the record for race wins, when, and which race beat it.

    The record becomes n in the first race in which anybody wins for the nth
    time, so it follows from a minimum for each n, without a pass over all races
    in order.
    """
    wins = races.where("position = 1 and driver_id is not null").select("season", "round", "driver_id").distinct()
    counted = wins.withColumn("record", F.row_number().over(
        Window.partitionBy("driver_id").orderBy("season", "round")).cast("long"))
    race = F.struct("season", "round")
    first = counted.groupBy("record").agg(F.min(race).alias("first"))
    beaten = first.select((F.col("record") - 1).alias("record"), F.col("first").alias("beaten"))
    return (counted.join(first, "record").where(race == F.col("first")).join(beaten, "record", "left")
            .join(drivers.select("driver_id", "driver_name"), "driver_id", "left")
            .select("season", "round", "driver_id", "driver_name", "record",
                    F.col("beaten.season").alias("beaten_season"), F.col("beaten.round").alias("beaten_round")))


def points_scale_history(fact: DataFrame) -> DataFrame:
    """What each place earned, and from which season to which.

    The usual points of a season are the most frequent ones, of equally frequent
    the largest; neighbouring seasons with equal ones form an era.
    """
    place = ["session_type", "position"]
    counts = (fact.where("position is not null and points is not null").groupBy(*place, "season", "points")
                  .agg(F.count(F.lit(1)).alias("n")))
    seasons = counts.groupBy(*place, "season").agg(
        F.max(F.struct("n", "points")).alias("top"), F.sum("n").alias("entries"))
    in_order = Window.partitionBy(*place).orderBy("season")
    usual = F.col("top.points")
    changed = (F.lag(usual).over(in_order) != usual).cast("int")
    eras = seasons.withColumn("changed", F.coalesce(changed, F.lit(0))).withColumn("era", F.sum("changed").over(in_order))
    return eras.groupBy(*place, "era").agg(
        F.min("season").alias("first_season"), F.max("season").alias("last_season"),
        F.first("top.points").alias("usual_points"), F.sum("entries").alias("entries"),
        F.sum(F.col("entries") - F.col("top.n")).alias("exceptions")).drop("era")


def classification_contradictions(fact: DataFrame, races: DataFrame) -> DataFrame:
    """Sessions whose classification contradicts itself or the calendar: one row
    per session and problem, with the number of cases.

    ``fact`` is read once for each kind of problem, so pass stored rows.
    """
    places = fact.where("position is not null").groupBy(*SESSION, "position").agg(
        F.count(F.lit(1)).alias("n"), F.min("points").alias("least"))
    held = places.groupBy(*SESSION).agg(
        F.count_if(F.col("n") > 1).alias("shared_position"),
        F.greatest(F.max("position") - F.count_if(F.col("position") >= 1), F.lit(0)).alias("missing_position"))
    ahead = Window.partitionBy(*SESSION).orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    limits = places.select(*SESSION, "position", F.min("least").over(ahead).alias("limit"))
    order = (fact.join(limits, [*SESSION, "position"]).groupBy(*SESSION)
                 .agg(F.count_if(F.col("points") > F.col("limit")).alias("points_order")))
    unplaced = fact.groupBy(*SESSION).agg(
        F.count_if(F.col("position").isNull() & (F.col("points") > 0)).alias("unplaced_points"))
    drivers = (fact.where("driver_id is not null").groupBy(*SESSION, "driver_id").count().groupBy(*SESSION)
                   .agg(F.count_if(F.col("count") > 1).alias("repeated_driver")))
    dates = (fact.where(F.col("session_type") == RACE).join(races.select("season", "round", "race_date"), ["season", "round"])
                 .groupBy(*SESSION).agg(F.count_if(F.col("date") != F.col("race_date")).alias("race_date")))
    found = [table.unpivot(SESSION, [c for c in table.columns if c not in SESSION], "problem", "cases")
             for table in (held.withColumn("missing_position", F.col("missing_position").cast("long")),
                           order, unplaced, drivers, dates)]
    return reduce(DataFrame.unionByName, found).where("cases > 0")
