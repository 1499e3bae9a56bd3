"""Analytics over the star model.

Each function takes model frames (the session fact, RACE rows, dimensions or
standings) and returns a DataFrame.  They aggregate before they join or rank,
so wide shuffles carry one row per group instead of one per result, and they
use only built-in expressions (whole-stage code generation, no Python rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.operators.dedup import keep_first
from pitlane.operators.ranking import global_rank
from pitlane.plans.gold import RACE, SPRINT

def _win():
    return F.col("position") == 1


def _decade(col: str = "season"):
    return (F.col(col) - F.pmod(F.col(col), F.lit(10))).cast("int")


# -- careers and champions ---------------------------------------------------

def career_summary(standings: DataFrame) -> DataFrame:
    """Career span, starts, wins, podiums, points and titles per driver."""
    return (standings.groupBy("driver_id", "driver_name", "nationality").agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count(F.lit(1)).alias("seasons"),
        F.sum("race_starts").cast("long").alias("race_starts"),
        F.sum("number_of_wins").cast("long").alias("wins"),
        F.sum("number_of_podiums").cast("long").alias("podiums"),
        F.sum("total_points").alias("total_points"),
        F.count_if(F.col("standing") == 1).alias("titles")))


def champions_by_season(drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Every standing-1 row of both championships (shared titles included)."""
    d = drivers.where(F.col("standing") == 1).select(
        "season", F.lit("driver").alias("kind"),
        F.col("driver_id").alias("champion_id"),
        F.col("driver_name").alias("champion_name"), "total_points",
        F.col("number_of_wins").alias("wins"))
    c = constructors.where(F.col("standing") == 1).select(
        "season", F.lit("constructor").alias("kind"),
        F.col("constructor_id").alias("champion_id"),
        F.col("constructor_name").alias("champion_name"), "total_points",
        F.col("number_of_wins").alias("wins"))
    return d.unionByName(c)


def standings_progression(fact: DataFrame, drivers: DataFrame) -> DataFrame:
    """Running points and wins per driver through each season.

    Sessions are ordered by round, a sprint before the race of its round.
    """
    known = fact.join(drivers.select("driver_id"), "driver_id", "left_semi")
    per_session = known.groupBy("season", "round", "session_type", "driver_id").agg(
        F.sum(F.coalesce(F.col("points").cast("double"), F.lit(0.0)))
         .alias("session_points"),
        F.count_if(_win()).alias("_wins"))
    order = [F.col("round"), F.when(F.col("session_type") == SPRINT, 0).otherwise(1)]
    running = (Window.partitionBy("season", "driver_id").orderBy(*order)
                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_session.select(
        "season", "round", "session_type", "driver_id", "session_points",
        F.sum("session_points").over(running).alias("cumulative_points"),
        F.sum("_wins").over(running).cast("long").alias("cumulative_wins"))


def points_share_by_season(standings: DataFrame) -> DataFrame:
    """Season points as a share of the season leader's points."""
    leader = F.max("total_points").over(Window.partitionBy("season"))
    return (standings.withColumn("leader_points", leader)
            .select("season", "driver_id", "standing", "total_points",
                    "leader_points",
                    F.when(F.col("leader_points") != 0,
                           F.col("total_points") / F.col("leader_points"))
                     .alias("share")))


def greatness_score(fact: DataFrame, standings: DataFrame, drivers: DataFrame,
                    min_race_rows: int = 10, store=None) -> DataFrame:
    """Era-neutral career score.

    Rates cancel season length and the ratio to the season's best points
    cancels the points scale: score = mean of RACE win rate, RACE podium
    rate, titles per season entered and mean season points over the season
    top.  Drivers below ``min_race_rows`` RACE rows are not scored.

    The global rank range-partitions the scores, which samples its input
    first; with a ``store`` (a :class:`Lakehouse`) the scores (one row per
    driver) are written once and ranked from the stored table, so the
    upstream plan runs once.
    """
    races = (fact.where(F.col("session_type") == RACE)
                 .join(drivers.select("driver_id"), "driver_id", "left_semi")
                 .groupBy("driver_id").agg(
                     F.count(F.lit(1)).alias("race_starts"),
                     F.count_if(_win()).alias("_wins"),
                     F.count_if(F.col("position").between(1, 3)).alias("_podiums"))
                 .where(F.col("race_starts") >= min_race_rows))
    top = F.max("total_points").over(Window.partitionBy("season"))
    ratio = F.when(top != 0, F.col("total_points") / top)
    seasons = (standings.withColumn("_ratio", F.coalesce(ratio, F.lit(0.0)))
                        .groupBy("driver_id", "driver_name").agg(
                            F.count(F.lit(1)).alias("_seasons"),
                            F.count_if(F.col("standing") == 1).alias("_titles"),
                            F.avg("_ratio").alias("points_ratio")))
    scored = races.join(seasons, "driver_id").select(
        "driver_id", "driver_name", "race_starts",
        (F.col("_wins") / F.col("race_starts")).alias("win_rate"),
        (F.col("_podiums") / F.col("race_starts")).alias("podium_rate"),
        (F.col("_titles") / F.col("_seasons")).alias("title_rate"),
        "points_ratio")
    scored = scored.withColumn("score", 0.25 * (
        F.col("win_rate") + F.col("podium_rate") + F.col("title_rate")
        + F.col("points_ratio")))
    if store is not None:
        store.write(scored, "gold", "greatness_scores")
        scored = store.read("gold", "greatness_scores")
    return global_rank(scored, "score", "greatness_rank")


# -- races and circuits --------------------------------------------------------

def circuit_winners(race_fact: DataFrame, races: DataFrame, circuits: DataFrame,
                    drivers: DataFrame) -> DataFrame:
    """The driver or drivers with the most race wins at each circuit."""
    wins = (race_fact.where(_win() & F.col("driver_id").isNotNull())
                     .groupBy("season", "round", "driver_id").count())
    at = (wins.join(races.select("season", "round", "circuit_id"), ["season", "round"])
              .join(circuits.select("circuit_id", "circuit_name"), "circuit_id")
              .groupBy("circuit_id", "circuit_name", "driver_id")
              .agg(F.sum("count").alias("wins")))
    best = at.withColumn("_best", F.max("wins").over(Window.partitionBy("circuit_id")))
    return (best.where(F.col("wins") == F.col("_best"))
                .join(drivers.select("driver_id", "driver_name"), "driver_id", "left")
                .select("circuit_id", "circuit_name", "driver_id", "driver_name",
                        "wins"))


def grid_to_finish_gain(race_fact: DataFrame) -> DataFrame:
    """Places gained from grid to finish per season and driver (pit-lane
    starts, grid 0, excluded)."""
    rows = race_fact.where(F.col("driver_id").isNotNull() & (F.col("grid") > 0)
                           & F.col("position").isNotNull())
    gain = F.col("grid") - F.col("position")
    return (rows.groupBy("season", "driver_id").agg(
        F.count(F.lit(1)).alias("races"),
        F.sum(gain.cast("long")).alias("total_gain"),
        F.max(gain).cast("int").alias("best_gain"))
        .select("season", "driver_id", "races", "total_gain",
                (F.col("total_gain") / F.col("races")).alias("mean_gain"),
                "best_gain"))


def constructor_reliability(race_fact: DataFrame,
                            constructors: DataFrame) -> DataFrame:
    """Share of race entries not classified, per season and constructor."""
    per = (race_fact.where(F.col("constructor_id").isNotNull())
                    .groupBy("season", "constructor_id").agg(
                        F.count(F.lit(1)).alias("entries"),
                        F.count("position").alias("classified")))
    return (per.join(constructors.select("constructor_id", "constructor_name"),
                     "constructor_id", "left")
               .select("season", "constructor_id", "constructor_name", "entries",
                       "classified",
                       (F.col("entries") - F.col("classified")).alias("not_classified"),
                       ((F.col("entries") - F.col("classified")) / F.col("entries"))
                       .alias("dnf_rate")))


def region_decade_wins(race_fact: DataFrame, drivers: DataFrame) -> DataFrame:
    """Race wins per decade and region of the winner."""
    wins = (race_fact.where(_win())
                     .groupBy("season", "driver_id").agg(F.count(F.lit(1)).alias("_w")))
    return (wins.join(drivers.select("driver_id", "region"), "driver_id")
                .withColumn("decade", _decade())
                .groupBy("decade", "region").agg(
                    F.sum("_w").cast("long").alias("wins"),
                    F.count_distinct("driver_id").alias("drivers")))


def age_at_first_win(race_fact: DataFrame, drivers: DataFrame) -> DataFrame:
    """First race win of each winner and their age in whole years that day."""
    first = (race_fact.where(_win() & F.col("date").isNotNull()
                             & F.col("driver_id").isNotNull())
                      .groupBy("driver_id")
                      .agg(F.min(F.struct("date", "season", "round")).alias("f")))
    joined = first.join(drivers.select("driver_id", "driver_name", "date_of_birth"),
                        "driver_id", "left")
    win, born = F.col("f.date"), F.col("date_of_birth")
    before_birthday = ((F.month(win) < F.month(born))
                       | ((F.month(win) == F.month(born))
                          & (F.dayofmonth(win) < F.dayofmonth(born))))
    age = F.year(win) - F.year(born) - F.when(before_birthday, 1).otherwise(0)
    return joined.select("driver_id", "driver_name",
                         win.alias("first_win_date"),
                         F.col("f.season").alias("first_win_season"),
                         F.col("f.round").alias("first_win_round"),
                         age.cast("int").alias("age_years"))


def win_streaks(race_fact: DataFrame) -> DataFrame:
    """Longest run of consecutive race entries that were all wins.

    Gaps and islands: within a driver's entries ordered by season and round,
    ``row_number - running count of wins`` is constant along a run of wins.
    """
    races = (race_fact.where(F.col("driver_id").isNotNull())
                      .groupBy("driver_id", "season", "round")
                      .agg(F.max(F.coalesce(_win(), F.lit(False)).cast("int")).alias("won")))
    w = Window.partitionBy("driver_id").orderBy("season", "round")
    islands = (races.withColumn("_grp", F.row_number().over(w)
                                - F.sum("won").over(w.rowsBetween(
                                    Window.unboundedPreceding, Window.currentRow)))
                    .where(F.col("won") == 1)
                    .groupBy("driver_id", "_grp").agg(
                        F.count(F.lit(1)).cast("int").alias("longest_streak"),
                        F.min(F.struct("season", "round")).alias("_start")))
    best = keep_first(islands, ["driver_id"],
                      [F.col("longest_streak").desc(), F.col("_start").asc()])
    return best.select("driver_id", "longest_streak",
                       F.col("_start.season").alias("streak_start_season"),
                       F.col("_start.round").alias("streak_start_round"))


def top_drivers_by_wins(race_fact: DataFrame, drivers: DataFrame,
                        top: int = 10) -> DataFrame:
    """All-time race winners ranked by wins; ties at the cut all appear."""
    wins = (race_fact.where(_win()).groupBy("driver_id")
                     .agg(F.count(F.lit(1)).alias("wins"))
                     .join(drivers.select("driver_id", "driver_name"), "driver_id"))
    # Distinct numbers of wins are ranked, one row each however many drivers
    # share one, and joined back.
    ahead = Window.orderBy(F.col("wins").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (wins.groupBy("wins").agg(F.count(F.lit(1)).alias("_drivers"))
                 .select("wins", (F.coalesce(F.sum("_drivers").over(ahead), F.lit(0)) + 1)
                         .cast("int").alias("rank"))
                 .where(F.col("rank") <= top))
    return wins.join(ranks, "wins").select("driver_id", "driver_name", "wins", "rank")


def season_summary(fact: DataFrame) -> DataFrame:
    """Per season: races, sprints, entries, drivers, constructors, winners."""
    race = F.col("session_type") == RACE
    return fact.groupBy("season").agg(
        F.count_distinct(F.when(race, F.col("round"))).alias("races"),
        F.count_distinct(F.when(F.col("session_type") == SPRINT, F.col("round")))
         .alias("sprints"),
        F.count_if(race).alias("entries"),
        F.count_distinct(F.when(race, F.col("driver_id"))).alias("drivers"),
        F.count_distinct(F.when(race, F.col("constructor_id"))).alias("constructors"),
        F.count_distinct(F.when(race & _win(), F.col("driver_id"))).alias("winners"),
        F.sum(F.col("points").cast("double")).alias("total_points"))


def sprint_vs_race_points(fact: DataFrame) -> DataFrame:
    """Each driver's season points split between races and sprints, in
    seasons that held sprints."""
    pts = F.col("points").cast("double")
    per = (fact.groupBy("season", "driver_id").agg(
        F.coalesce(F.sum(F.when(F.col("session_type") == RACE, pts)), F.lit(0.0))
         .alias("race_points"),
        F.coalesce(F.sum(F.when(F.col("session_type") == SPRINT, pts)), F.lit(0.0))
         .alias("sprint_points"),
        F.max((F.col("session_type") == SPRINT).cast("int")).alias("_sprint")))
    has_sprint = F.max("_sprint").over(Window.partitionBy("season")) == 1
    total = F.col("race_points") + F.col("sprint_points")
    return (per.withColumn("_season_sprints", has_sprint)
               .where(F.col("_season_sprints") & F.col("driver_id").isNotNull())
               .select("season", "driver_id", "race_points", "sprint_points",
                       F.when(total != 0, F.col("sprint_points") / total)
                        .alias("sprint_share")))


def team_dominance(race_fact: DataFrame, constructors: DataFrame) -> DataFrame:
    """Share of a season's race wins taken by its leading constructor."""
    per = (race_fact.where(_win() & F.col("constructor_id").isNotNull())
                    .groupBy("season", "constructor_id")
                    .agg(F.count(F.lit(1)).alias("top_wins")))
    totals = F.sum("top_wins").over(Window.partitionBy("season"))
    best = keep_first(per.withColumn("wins", totals), ["season"],
                      [F.col("top_wins").desc(), F.col("constructor_id").asc()])
    return (best.join(constructors.select("constructor_id", "constructor_name"),
                      "constructor_id", "left")
                .select("season", "wins",
                        F.col("constructor_id").alias("top_constructor_id"),
                        "constructor_name", "top_wins",
                        (F.col("top_wins") / F.col("wins")).alias("top_share")))


def teammate_head_to_head(race_fact: DataFrame) -> DataFrame:
    """How often each of two team-mates finished ahead of the other.

    Team-mates share season, round and constructor.  The output is one row
    per pair of team-mates, so the self join emits pairs only inside a car
    entry list of one team in one race.
    """
    rows = (race_fact.where(F.col("driver_id").isNotNull()
                            & F.col("constructor_id").isNotNull())
                     .select("season", "round", "constructor_id", "driver_id",
                             "position"))
    a = rows.select("season", "round", "constructor_id",
                    F.col("driver_id").alias("driver_a"), F.col("position").alias("pa"))
    b = rows.select("season", "round", "constructor_id",
                    F.col("driver_id").alias("driver_b"), F.col("position").alias("pb"))
    pairs = (a.join(b, ["season", "round", "constructor_id"])
              .where(F.col("driver_a") < F.col("driver_b")))
    pa, pb = F.col("pa"), F.col("pb")
    return pairs.groupBy("season", "constructor_id", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("races_together"),
        F.count_if(pa.isNotNull() & (pb.isNull() | (pb > pa))).alias("a_ahead"),
        F.count_if(pb.isNotNull() & (pa.isNull() | (pa > pb))).alias("b_ahead"))


def session_results_wide(fact: DataFrame, races: DataFrame, drivers: DataFrame,
                         constructors: DataFrame) -> DataFrame:
    """Every fact row with race, circuit, driver and constructor context."""
    r = races.select("season", "round", "race_name", "race_date", "country")
    d = drivers.select("driver_id", "driver_name",
                       F.col("region").alias("driver_region"))
    c = constructors.select("constructor_id", "constructor_name")
    return (fact.join(r, ["season", "round"], "left")
                .join(d, "driver_id", "left")
                .join(c, "constructor_id", "left")
                .select("season", "round", "session_type", "driver_id",
                        "constructor_id", "position", "points", "is_win",
                        "race_name", "race_date", "country", "driver_name",
                        "driver_region", "constructor_name"))


# -- estimates -------------------------------------------------------------------

def approx_drivers_per_season(results: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct drivers and constructors per season from mergeable HLL
    sketches (exact while a sketch is still in list or set mode)."""
    rows = results.where(F.col("season").isNotNull())
    return rows.groupBy("season").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("driverId", lg_k)).alias("drivers"),
        F.hll_sketch_estimate(F.hll_sketch_agg("constructorId", lg_k))
         .alias("constructors"))


def approx_points_quantiles(race_fact: DataFrame,
                            accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of classified points per decade."""
    rows = race_fact.where(F.col("position").isNotNull()
                           & F.col("points").isNotNull())
    q = F.percentile_approx(F.col("points").cast("double"),
                            F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (rows.withColumn("decade", _decade())
                .groupBy("decade").agg(F.count(F.lit(1)).alias("entries"),
                                       q.alias("q"))
                .select("decade", "entries", F.col("q")[0].alias("p50"),
                        F.col("q")[1].alias("p90")))


# -- title decider -----------------------------------------------------------------

def title_decider_round(fact: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per season, the session after which the driver title was settled.

    After each session the champion's running total is compared with the
    best running total of any other driver plus the most points still
    available (the sum over the season's later sessions of the highest
    points any entry scored there).  The title is decided at the first
    session where the margin exceeds what is available, or at the last
    session.

    Points are never negative, so running totals only grow: the best rival
    total after session n is the running maximum, over sessions up to n, of
    each session's best rival total.  Every step therefore aggregates to one
    row per session before a season-wide window runs; no session × driver
    grid is built and no season's entries meet in one task.

    Returns ``season, round, session_type, champion_id, lead_points,
    points_available, sessions``.
    """
    known = fact.join(drivers.select("driver_id"), "driver_id", "left_semi")
    pts = F.coalesce(F.col("points").cast("double"), F.lit(0.0))
    seq = F.when(F.col("session_type") == SPRINT, 0).otherwise(1)
    in_season = Window.partitionBy("season").orderBy("round", "_seq")
    # What is still to come is summed from the season's end, in one pass.
    from_end = Window.partitionBy("season").orderBy(F.desc("round"), F.desc("_seq"))
    sessions = (fact.groupBy("season", "round", "session_type")
                    .agg(F.max(pts).alias("_max"))
                    .withColumn("_seq", seq)
                    .select("season", "round", "session_type",
                            F.row_number().over(in_season).alias("_n"),
                            F.coalesce(F.sum("_max").over(from_end.rowsBetween(
                                Window.unboundedPreceding, -1)), F.lit(0.0))
                             .alias("points_available"),
                            F.count(F.lit(1)).over(Window.partitionBy("season"))
                             .cast("long").alias("sessions")))
    scored = (known.groupBy("season", "round", "session_type", "driver_id")
                   .agg(F.sum(pts).alias("_p"), F.count_if(_win()).alias("_w"))
                   .join(sessions.select("season", "round", "session_type", "_n"),
                         ["season", "round", "session_type"]))
    running = (Window.partitionBy("season", "driver_id").orderBy("_n")
                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scored = scored.withColumn("_total", F.sum("_p").over(running))
    finals = scored.groupBy("season", "driver_id").agg(F.sum("_p").alias("_final"),
                                                       F.sum("_w").alias("_wins"))
    champs = keep_first(finals, ["season"], [F.col("_final").desc(), F.col("_wins").desc(),
                                             F.col("driver_id").asc()])
    champs = champs.select("season", F.col("driver_id").alias("champion_id"))
    is_champ = F.col("driver_id") == F.col("champion_id")
    per_session = (scored.join(champs, "season")
                         .groupBy("season", "_n", "champion_id")
                         .agg(F.max(F.when(~is_champ, F.col("_total"))).alias("_rival_n"),
                              F.max(F.when(is_champ, F.col("_total"))).alias("_mine_n")))
    timeline = sessions.join(per_session, ["season", "_n"], "left")
    upto = (Window.partitionBy("season").orderBy("_n")
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = timeline.withColumns({
        "_rival": F.max("_rival_n").over(upto),
        "_mine": F.last("_mine_n", ignorenulls=True).over(upto),
        "_champ": F.first("champion_id", ignorenulls=True).over(
            Window.partitionBy("season")),
    })
    margin = (F.coalesce(F.col("_mine"), F.lit(0.0))
              - F.coalesce(F.col("_rival"), F.lit(0.0)))
    decided = (marked.withColumn("lead_points", margin)
                     .where((F.col("lead_points") > F.col("points_available"))
                            | (F.col("_n") == F.col("sessions"))))
    first = keep_first(decided, ["season"], [F.col("_n").asc()])
    return first.select("season", "round", "session_type",
                        F.col("_champ").alias("champion_id"), "lead_points",
                        "points_available", "sessions")


# -- form ------------------------------------------------------------------------

def pole_to_win_conversion(race_fact: DataFrame, drivers: DataFrame) -> DataFrame:
    """How often each driver turned a start from grid slot 1 into a race win.

    Per driver with at least one start from grid 1: poles, wins_from_pole
    and conversion = wins_from_pole / poles; driver_name from the driver
    dimension (NULL when unknown).  One aggregation over RACE rows.
    """
    poles = (race_fact.where(F.col("driver_id").isNotNull() & (F.col("grid") == 1))
                      .groupBy("driver_id").agg(
                          F.count(F.lit(1)).alias("poles"),
                          F.count_if(_win()).alias("wins_from_pole")))
    return (poles.join(drivers.select("driver_id", "driver_name"), "driver_id", "left")
                 .select("driver_id", "driver_name", "poles", "wins_from_pole",
                         (F.col("wins_from_pole") / F.col("poles")).alias("conversion")))


def rolling_form(race_fact: DataFrame, entries: int = 5) -> DataFrame:
    """Points over each driver's last ``entries`` race entries.

    One row per driver and race entry (a driver with two cars in a race
    counts the race once, summing its points): ``form_points`` sums points
    (NULL as 0) over this entry and the previous ``entries - 1`` ones, in
    season and round order; ``form_entries`` is how many entries that window
    holds.  The window is per driver over one row per race, so its size is
    bounded by the races a driver entered.
    """
    races = (race_fact.where(F.col("driver_id").isNotNull())
                      .groupBy("driver_id", "season", "round")
                      .agg(F.sum(F.coalesce(F.col("points").cast("double"), F.lit(0.0)))
                            .alias("points")))
    last = (Window.partitionBy("driver_id").orderBy("season", "round")
                  .rowsBetween(-(entries - 1), Window.currentRow))
    return races.select("driver_id", "season", "round", "points",
                        F.sum("points").over(last).alias("form_points"),
                        F.count(F.lit(1)).over(last).alias("form_entries"))
