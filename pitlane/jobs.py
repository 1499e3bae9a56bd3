"""Runnable jobs: each takes a session and the folder of landing tables.

Every job reads the landing tables it needs from ``data_dir`` (one Parquet
table per feed, rows tagged with ``batch_id``) and returns a DataFrame
without collecting it.  Jobs that store tables use a fresh folder below the
session's shared work root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators.quality import null_profile as _null_profile
from pitlane.operators.sets import null_safe_on
from pitlane.plans import (analytics, audit, changes, forecast, gate, gold, history, ledger, models, records,
                           setup, standings, strengths)
from pitlane.plans import silver as silver_plan
from pitlane.plans.entities import ENTITIES, SILVER_COLUMNS
from pitlane.plans.loads import Pipeline
from pitlane.plans.model import StarModel, StoredModel
from pitlane.session import fresh_folder
from pitlane.sources.lakehouse import Lakehouse
from pitlane.sources.readers import LANDING_SCHEMAS, LandingFiles, LandingTables
from pitlane.streaming import live, triggers

LANDING_ENTITIES = ("circuits", "races", "constructors", "drivers",
                    "race_results", "sprint_results")


def model(spark: SparkSession, data_dir: str, store: str | None = None,
          by_race: bool = False) -> StarModel | StoredModel:
    """The star model over landing tables or, with ``store``, as loads left it in
    that lakehouse.  ``by_race`` brings the landing tables' results together by race."""
    if store:
        return StoredModel(Lakehouse(spark, store))
    return StarModel(LandingTables(spark, data_dir), by_race)


# -- silver and gold tables ---------------------------------------------------
#
# These jobs run the full refresh of the entities they need, so every table
# is written (and the cleaning report stored) before it is returned.

def _stored_silver(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    pipe = _pipeline(spark, data_dir, f"silver-{entity}", entities=[entity],
                     build_gold=False, report=True)
    pipe.full_refresh()
    return pipe.lh.read("silver", ENTITIES[entity].silver).select(*SILVER_COLUMNS[entity])


def silver_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per circuit id, business names, title-cased text."""
    return _stored_silver(spark, data_dir, "circuits")


def silver_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per (season, round) with a title-cased race name."""
    return _stored_silver(spark, data_dir, "races")


def silver_constructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per constructor id, title-cased nationality."""
    return _stored_silver(spark, data_dir, "constructors")


def silver_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per driver id with a flattened, title-cased name."""
    return _stored_silver(spark, data_dir, "drivers")


def silver_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per (driver, constructor, season, round)."""
    return _stored_silver(spark, data_dir, "race_results")


def silver_sprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sprint results by key, latest batch then latest date winning."""
    return _stored_silver(spark, data_dir, "sprint_results")


def _stored_gold(spark: SparkSession, data_dir: str, entities: list[str],
                 table: str, columns: list[str]) -> DataFrame:
    pipe = _pipeline(spark, data_dir, f"gold-{table}", entities=entities)
    pipe.full_refresh()
    return pipe.lh.read("gold", table).select(*columns)


def nationality_region_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nationality → region with title-cased keys, rewritten every run."""
    return _stored_gold(spark, data_dir, [], "ref_nationality_region",
                        ["nationality", "region"])


def dim_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned race with its circuit's name, locality and country."""
    return _stored_gold(spark, data_dir, ["circuits", "races"], "dim_races",
                        ["season", "round", "race_name", "race_date", "circuit_name",
                         "locality", "country"])


def dim_constructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constructors with the region of their nationality."""
    return _stored_gold(spark, data_dir, ["constructors"], "dim_constructors",
                        ["constructor_id", "constructor_name", "nationality", "region"])


def dim_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers with full name, birth date, nationality and region."""
    return _stored_gold(spark, data_dir, ["drivers"], "dim_drivers",
                        ["driver_id", "driver_name", "date_of_birth", "nationality",
                         "region"])


def fact_session_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race and sprint results stacked into one fact with outcome flags,
    stored partitioned by season."""
    return _stored_gold(spark, data_dir, ["race_results", "sprint_results"],
                        "fact_session_result", gold.FACT_COLUMNS)


# -- standings -------------------------------------------------------------

def driver_standings(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Drivers ranked per season by points then wins, published as the
    view ``vw_driver_standing``."""
    m = model(spark, data_dir, store)
    return standings.publish_view(
        standings.driver_standings(m.fact, m.dim_drivers), "vw_driver_standing")


def constructor_standings(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Constructors ranked per season, published as
    ``constructors_standing_vw``."""
    m = model(spark, data_dir, store)
    return standings.publish_view(
        standings.constructor_standings(m.fact, m.dim_constructors),
        "constructors_standing_vw")


def season_driver_table(spark: SparkSession, data_dir: str,
                        season: int = 2024, store: str | None = None) -> DataFrame:
    """One season's driver championship table (default: 2024)."""
    m = model(spark, data_dir, store)
    return standings.season_table(
        standings.driver_standings(m.fact, m.dim_drivers), season, "driver_id")


def season_constructor_table(spark: SparkSession, data_dir: str,
                             season: int = 2025, store: str | None = None) -> DataFrame:
    """One season's constructor table (default: the running 2025 season)."""
    m = model(spark, data_dir, store)
    return standings.season_table(
        standings.constructor_standings(m.fact, m.dim_constructors), season,
        "constructor_id")


def compare_drivers(spark: SparkSession, data_dir: str,
                    names: list[str] | None = None,
                    since: int = 2015, store: str | None = None) -> DataFrame:
    """Chosen drivers' standings from ``since`` onward.

    Without ``names``, the drivers compared are the champions of the two
    latest seasons (2024 and 2025), every driver carrying such a name.
    """
    m = model(spark, data_dir, store)
    table = standings.driver_standings(m.fact, m.dim_drivers)
    if names is None:
        chosen = (table.where((F.col("standing") == 1)
                              & F.col("season").isin(2024, 2025))
                       .select("driver_name"))
        return standings.compare_drivers(table, chosen, since)
    return standings.compare_drivers(table, names, since)


# -- quality ---------------------------------------------------------------

def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count per column of every landing entity."""
    landing = LandingTables(spark, data_dir)
    out = None
    for name in LANDING_ENTITIES:
        prof = _null_profile(landing.read(name), name)
        out = prof if out is None else out.unionByName(prof)
    return out



# -- analytics -------------------------------------------------------------

def _driver_table(m: StarModel) -> DataFrame:
    return standings.driver_standings(m.fact, m.dim_drivers)


def career_summary(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Career span, starts, wins, podiums, points and titles per driver."""
    return analytics.career_summary(_driver_table(model(spark, data_dir, store)))


def champions_by_season(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Driver and constructor champions of every season."""
    m = model(spark, data_dir, store)
    both = standings.both_standings(m.fact, m.dim_drivers, m.dim_constructors)
    return analytics.champions_by_season(*[
        both.where(F.col("kind") == kind).withColumnsRenamed({"id": f"{kind}_id", "name": f"{kind}_name"})
        for kind in ("driver", "constructor")])


def standings_progression(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Running points and wins per driver, session by session."""
    m = model(spark, data_dir, store)
    return analytics.standings_progression(m.fact, m.dim_drivers)


def points_share_by_season(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Season points as a share of the leader's, comparable across scales."""
    return analytics.points_share_by_season(_driver_table(model(spark, data_dir, store)))


def greatness_score(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Era-neutral career score and rank of drivers with 10+ race starts."""
    m = model(spark, data_dir, store)
    return analytics.greatness_score(m.fact, _driver_table(m), m.dim_drivers,
                                     store=_lakehouse(spark, "greatness"))


def circuit_winners(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Most successful driver(s) at each circuit."""
    m = model(spark, data_dir, store)
    return analytics.circuit_winners(m.race_fact, m.races, m.circuits, m.dim_drivers)


def grid_to_finish_gain(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Places gained from grid to finish per season and driver."""
    return analytics.grid_to_finish_gain(model(spark, data_dir, store).race_fact)


def constructor_reliability(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Share of unclassified race entries per season and constructor."""
    m = model(spark, data_dir, store)
    return analytics.constructor_reliability(m.race_fact, m.dim_constructors)


def region_decade_wins(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Race wins by the winner's region per decade."""
    m = model(spark, data_dir, store)
    return analytics.region_decade_wins(m.race_fact, m.dim_drivers)


def age_at_first_win(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Each winner's first race win and age that day."""
    m = model(spark, data_dir, store)
    return analytics.age_at_first_win(m.race_fact, m.dim_drivers)


def win_streaks(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Longest run of consecutive race wins per driver."""
    return analytics.win_streaks(model(spark, data_dir, store).race_fact)


def top_drivers_by_wins(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """All-time top ten race winners (ties at tenth included)."""
    m = model(spark, data_dir, store)
    return analytics.top_drivers_by_wins(m.race_fact, m.dim_drivers)


def season_summary(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Races, sprints, entries, drivers, constructors, winners per season."""
    return analytics.season_summary(model(spark, data_dir, store).fact)


def sprint_vs_race_points(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Season points split between races and sprints."""
    return analytics.sprint_vs_race_points(model(spark, data_dir, store).fact)


def team_dominance(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Leading constructor's share of each season's race wins."""
    m = model(spark, data_dir, store)
    return analytics.team_dominance(m.race_fact, m.dim_constructors)


def teammate_head_to_head(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Head-to-head finishing record of team-mates."""
    return analytics.teammate_head_to_head(model(spark, data_dir, store).race_fact)


def session_results_wide(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """One wide row per session result for dashboards."""
    m = model(spark, data_dir, store)
    return analytics.session_results_wide(m.fact, m.dim_races, m.dim_drivers,
                                          m.dim_constructors)


def approx_drivers_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates of distinct drivers and constructors per season."""
    return analytics.approx_drivers_per_season(
        LandingTables(spark, data_dir).read("race_results"))


def approx_points_quantiles(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Approximate median and 90th percentile of classified points per decade."""
    return analytics.approx_points_quantiles(model(spark, data_dir, store).race_fact)


def title_decider_round(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Session after which each season's driver title was settled."""
    m = model(spark, data_dir, store)
    return analytics.title_decider_round(m.fact, m.dim_drivers)


def rescored_championships(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Each season's driver table as landed and under today's points scale."""
    m = model(spark, data_dir, store)
    return records.rescored_championships(m.fact, m.dim_drivers)


def constructor_head_to_head(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Constructors compared by their best finishers, race by race."""
    return records.constructor_head_to_head(model(spark, data_dir, store, by_race=True).race_fact)


def dashboard_totals(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Season and region totals with every subtotal."""
    m = model(spark, data_dir, store)
    return records.dashboard_totals(m.fact, m.dim_drivers, m.dim_constructors)


def record_progression(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """How the record for race wins moved through history."""
    m = model(spark, data_dir, store)
    return records.record_progression(m.race_fact, m.dim_drivers)


def points_scale_history(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Points that each finishing place earned, and when that changed."""
    return records.points_scale_history(model(spark, data_dir, store).fact)


# -- audits ----------------------------------------------------------------

def duplicate_result_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result keys landing more than once, with batches and versions."""
    return audit.duplicate_result_keys(LandingTables(spark, data_dir).read("race_results"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result rows per batch that arrived after their race's batch."""
    return audit.late_arrivals(LandingTables(spark, data_dir).read("race_results"))


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result keys corrected in a later batch, first and final values."""
    return audit.correction_audit(LandingTables(spark, data_dir).read("race_results"))


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, new keys and repeated keys per landing batch."""
    return audit.load_history(LandingTables(spark, data_dir).read("race_results"))


def orphan_references(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """References to entities that do not exist."""
    m = model(spark, data_dir, store)
    return audit.orphan_references(m.fact, m.drivers, m.constructors, m.races,
                                   m.circuits)


def classification_contradictions(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Sessions whose classification contradicts itself or the calendar."""
    m = model(spark, data_dir, store)
    rows = _lakehouse(spark, "classification")
    rows.write(m.fact.select(*records.SESSION, "driver_id", "position", "points", "date"), "staging", "sessions")
    return records.classification_contradictions(rows.read("staging", "sessions"), m.races)


def unmapped_nationalities(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Nationalities the region lookup does not cover."""
    m = model(spark, data_dir, store)
    return audit.unmapped_nationalities(m.dim_drivers, m.dim_constructors, m.lookup)


# -- stored loads ------------------------------------------------------------

def _lakehouse(spark: SparkSession, purpose: str) -> Lakehouse:
    return Lakehouse(spark, fresh_folder(spark, purpose))


def _pipeline(spark: SparkSession, data_dir: str, purpose: str,
              store: str | None = None, files: bool = False, **kwargs) -> Pipeline:
    landing = (LandingFiles if files else LandingTables)(spark, data_dir)
    lakehouse = Lakehouse(spark, store) if store else _lakehouse(spark, purpose)
    return Pipeline(spark, landing, lakehouse, **kwargs)


def full_refresh_load(spark: SparkSession, data_dir: str, store: str | None = None,
                      files: bool = False, key_buckets: int | None = None) -> DataFrame:
    """Rebuild all bronze, silver and gold tables; return the session fact.

    ``store`` names the folder of a lasting lakehouse (default: a new one).
    With ``files``, ``data_dir`` holds landing files in batch folders.
    ``key_buckets`` splits each season of a new lakehouse's large tables.
    """
    return _pipeline(spark, data_dir, "full-refresh", store, files,
                     key_buckets=key_buckets).full_refresh()


def incremental_batch_load(spark: SparkSession, data_dir: str, store: str | None = None,
                           batch_id: str | None = None, files: bool = False,
                           key_buckets: int | None = None) -> DataFrame:
    """Load one named batch, or else every pending one in order; return the fact.

    The other options are those of :func:`full_refresh_load`.
    """
    pipe = _pipeline(spark, data_dir, "incremental", store, files, key_buckets=key_buckets)
    if batch_id:
        pipe.load_batch(batch_id)
    else:
        pipe.run_pending()
    return pipe.fact()


def incremental_resume_after_crash(spark: SparkSession, data_dir: str,
                                   batch_id: str = "2025-08") -> DataFrame:
    """Adopt the stored ledger, resume the batch a crash left in progress,
    load what is pending, and report the ledger per batch."""
    pipe = _pipeline(spark, data_dir, "resume")
    pipe.ledger.adopt(LandingTables(spark, data_dir).read("batch_control"))
    pipe.resume(batch_id)
    return ledger.ledger_summary(pipe.ledger.read())


def reload_named_batch(spark: SparkSession, data_dir: str,
                       batch_id: str = "2025-03") -> DataFrame:
    """Load all result batches, reload one, return silver results."""
    pipe = _pipeline(spark, data_dir, "reload", entities=["race_results"],
                     build_gold=False)
    pipe.run_pending()
    pipe.load_batch(batch_id)
    return pipe.lh.read("silver", "results").select(*SILVER_COLUMNS["race_results"])


def silver_upsert_any_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert result batches newest first; the guard makes order irrelevant."""
    pipe = _pipeline(spark, data_dir, "any-order", entities=["race_results"],
                     build_gold=False)
    results = LandingTables(spark, data_dir).read("race_results")
    batches = sorted((r[0] for r in results.select("batch_id").distinct().collect()),
                     reverse=True)
    entity = ENTITIES["race_results"]
    for batch in batches:
        pipe.merge_silver(entity, results.where(F.col("batch_id") == batch),
                          pipe._now())
    return pipe.lh.read("silver", "results").select(
        *SILVER_COLUMNS["race_results"], "created_timestamp", "updated_timestamp")


def restore_to_batch(spark: SparkSession, data_dir: str,
                     batch_id: str = "2025-06") -> DataFrame:
    """Reset silver results (and their fact rows) to the state after a batch."""
    pipe = _pipeline(spark, data_dir, "restore",
                     entities=["race_results", "sprint_results"])
    pipe.full_refresh()
    return pipe.restore_to_batch("race_results", batch_id).select(
        *SILVER_COLUMNS["race_results"])


def state_as_of_batch(spark: SparkSession, data_dir: str,
                      batch_id: str = "2025-04") -> DataFrame:
    """Driver state as it stood right after a batch, from retained rows."""
    rows = LandingTables(spark, data_dir).read("drivers")
    return silver_plan.clean("drivers", rows.where(F.col("batch_id") <= batch_id))


def dim_races_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race dimension maintained batch by batch."""
    pipe = _pipeline(spark, data_dir, "dim-races", entities=["circuits", "races"])
    pipe.run_pending()
    return pipe.lh.read("gold", "dim_races").select(
        "season", "round", "race_name", "race_date", "circuit_name", "locality",
        "country")


def incremental_vs_full_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session-fact rows that differ between an incremental and a full load."""
    results = ["race_results", "sprint_results"]
    full = _pipeline(spark, data_dir, "diff-full", entities=results).full_refresh()
    pipe = _pipeline(spark, data_dir, "diff-incremental", entities=results)
    pipe.run_pending()
    return fact_differences(full, pipe.fact())


def _differing_sessions(full: DataFrame, incremental: DataFrame) -> DataFrame:
    """Sessions whose rows are not the same on both sides, told by their number and
    by two 64-bit digests of them.  A digest passes over NULLs, so it is told where
    they are."""
    session = ["season", "round", "session_type"]
    content = [x for c in gold.FACT_COLUMNS for x in (F.col(c).isNull(), F.col(c))]
    digests = [F.count(F.lit(1)).alias("n"), *[
        F.bit_xor(F.xxhash64(F.lit(salt), *content)).alias(f"digest_{salt}") for salt in (1, 2)]]
    both = full.groupBy(*session).agg(*digests).unionByName(incremental.groupBy(*session).agg(*digests))
    return (both.groupBy(*session, "n", "digest_1", "digest_2").count().where("count <> 2")
                .select(*session).distinct())


def fact_differences(full: DataFrame, incremental: DataFrame) -> DataFrame:
    """Keys present on one side only or with differing non-key values.  Only rows of
    sessions that differ are compared one by one."""
    keys = gold.FACT_KEYS
    store = _lakehouse(full.sparkSession, "differences")
    store.write(_differing_sessions(full, incremental), "staging", "sessions")
    sessions = store.read("staging", "sessions")
    full, incremental = [side.join(sessions, null_safe_on(side, sessions, sessions.columns), "left_semi")
                         for side in (full, incremental)]
    others = [c for c in gold.FACT_COLUMNS if c not in keys]
    a = full.select(*keys, F.struct(*others).alias("a"), F.lit(True).alias("in_a"))
    b = incremental.select(*[F.col(k).alias(f"b_{k}") for k in keys],
                           F.struct(*others).alias("b"), F.lit(True).alias("in_b"))
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"b_{k}"))
    joined = a.join(b, cond, "full_outer")
    side = (F.when(F.col("in_b").isNull(), "full_only")
             .when(F.col("in_a").isNull(), "incremental_only")
             .otherwise("both_differ"))
    differs = (F.col("in_a").isNull() | F.col("in_b").isNull()
               | ~F.col("a").eqNullSafe(F.col("b")))
    return joined.where(differs).select(
        *[F.coalesce(F.col(k), F.col(f"b_{k}")).alias(k) for k in keys],
        side.alias("side"))


# -- changes and history ---------------------------------------------------------

def landing_batches(spark: SparkSession, data_dir: str, entities) -> list[str]:
    """The batches that hold rows of any of the entities, in order."""
    landing = LandingTables(spark, data_dir)
    ids = None
    for name in entities:
        found = landing.read(name).select("batch_id")
        ids = found if ids is None else ids.unionByName(found)
    return sorted(r[0] for r in ids.distinct().collect())


def standings_changes_by_batch(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Which drivers' season figures each batch changed, with the values before
    and after it, late results and corrections of old seasons included.

    Every batch is loaded by a run of its own into one lasting store."""
    store = store or fresh_folder(spark, "standings-changes")
    feeds = ["drivers", "race_results", "sprint_results"]
    for batch in landing_batches(spark, data_dir, feeds):
        _pipeline(spark, data_dir, "changes", store, entities=feeds, track_standings=True).load_batch(batch)
    return Lakehouse(spark, store).read("gold", changes.CHANGES).select(*changes.COLUMNS)


def withdraw_bad_batch(spark: SparkSession, data_dir: str, batch_id: str = "2025-05",
                       store: str | None = None) -> DataFrame:
    """Take one batch back out of bronze, silver and gold while later ones stay,
    and return the wide session rows that are left.

    A ``store`` is taken as loaded; without one, all batches are loaded first."""
    if store is None:
        store = fresh_folder(spark, "withdrawal")
        pipe = _pipeline(spark, data_dir, "withdrawal", store)
        for batch in landing_batches(spark, data_dir, LANDING_ENTITIES):
            pipe.load_batch(batch)
    _pipeline(spark, data_dir, "withdrawal", store).withdraw_batch(batch_id)
    return session_results_wide(spark, data_dir, store)


def gated_batch_load(spark: SparkSession, data_dir: str, limit: float = 0.02,
                     store: str | None = None) -> DataFrame:
    """Load all batches in order but keep those out of silver and gold in which
    more than ``limit`` of the race results fail; one row per decision."""
    pipe = _pipeline(spark, data_dir, "gated", store)
    for batch in landing_batches(spark, data_dir, LANDING_ENTITIES):
        gate.load_gated(pipe, batch, limit)
    return pipe.lh.read("control", "gate_decisions").select(*gate.DECISION)


def standings_as_of_time(spark: SparkSession, data_dir: str,
                         moment: str = "2025-06-15 00:00:00") -> DataFrame:
    """Driver and constructor standings as they stood at a moment (UTC), from the
    batches that the ledger says were completed by then."""
    landing = LandingTables(spark, data_dir)
    return history.standings_of(StarModel(history.LandingAsOf(landing, landing.read("batch_control"), moment)))


def dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name and nationality that drivers and constructors had, and from
    which batch to which."""
    landing = LandingTables(spark, data_dir)
    return history.dimension_history(landing, model(spark, data_dir).lookup)


# -- bronze --------------------------------------------------------------------

BRONZE_COLUMNS = ["ingestion_timestamp", "data_source"]


def bronze_ingest(spark: SparkSession, data_dir: str, entity: str, files: bool = False) -> DataFrame:
    """Load one landing entity, from tables or files, into bronze with lineage;
    every row kept."""
    pipe = _pipeline(spark, data_dir, f"bronze-{entity}", files=files, entities=[entity],
                     build_gold=False)
    now = pipe._now()
    rows = pipe.landing.read_with_lineage(entity, now=now)
    pipe.lh.write(rows, "bronze", entity, partition_by=["batch_id"])
    landing_cols = ENTITIES[entity].landing_columns
    return pipe.bronze(entity).select(*landing_cols, "batch_id", *BRONZE_COLUMNS)


def bronze_ingest_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Circuits into bronze, lineage added, nothing filtered."""
    return bronze_ingest(spark, data_dir, "circuits")


def bronze_ingest_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Races into bronze, lineage added, nothing filtered."""
    return bronze_ingest(spark, data_dir, "races")


def bronze_ingest_constructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constructors into bronze, lineage added, nothing filtered."""
    return bronze_ingest(spark, data_dir, "constructors")


def bronze_ingest_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers (nested name kept) into bronze, lineage added."""
    return bronze_ingest(spark, data_dir, "drivers")


def bronze_ingest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race results into bronze, lineage added, every row kept."""
    return bronze_ingest(spark, data_dir, "race_results")


def bronze_ingest_sprints(spark: SparkSession, data_dir: str, files: bool = False) -> DataFrame:
    """Sprint results into bronze, lineage added, every row kept.  As ``files``
    they are multi-line documents, each an array of rows."""
    return bronze_ingest(spark, data_dir, "sprint_results", files)


def bronze_replace_batch(spark: SparkSession, data_dir: str,
                         batch_id: str = "2025-05",
                         emptied: str = "2025-12") -> DataFrame:
    """Replace one bronze batch twice and empty another; other batches stay."""
    pipe = _pipeline(spark, data_dir, "bronze-replace", entities=["race_results"],
                     build_gold=False)
    now = pipe._now()
    landing = pipe.landing
    pipe.lh.write(landing.read_with_lineage("race_results", now=now), "bronze",
                  "race_results", partition_by=["batch_id"])
    for _ in range(2):
        pipe.lh.replace_partition(
            landing.read_with_lineage("race_results", batch_id, now=now),
            "bronze", "race_results", "batch_id", batch_id)
    nothing = landing.read_with_lineage("race_results", emptied, now=now).limit(0)
    pipe.lh.replace_partition(nothing, "bronze", "race_results", "batch_id", emptied)
    return pipe.bronze("race_results").select(
        *ENTITIES["race_results"].landing_columns, "batch_id")


# -- ledger --------------------------------------------------------------------

def next_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next landing batch to load, from the listing and the ledger."""
    landing = LandingTables(spark, data_dir)
    return ledger.next_batch(landing.listing(), landing.read("batch_control"))


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, bytes, flag and readiness of each landing batch folder."""
    return ledger.landing_manifest(LandingTables(spark, data_dir).listing())


def stuck_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches left in progress, or opened more than once."""
    return ledger.stuck_batches(LandingTables(spark, data_dir).read("batch_control"))


def _stored_ledger(spark: SparkSession, data_dir: str, purpose: str) -> ledger.Ledger:
    book = ledger.Ledger(_lakehouse(spark, purpose))
    book.adopt(LandingTables(spark, data_dir).read("batch_control"))
    return book


def begin_batch(spark: SparkSession, data_dir: str,
                batch_id: str = "2025-09") -> DataFrame:
    """Open a batch in the stored ledger (idempotent); return the ledger."""
    book = _stored_ledger(spark, data_dir, "begin-batch")
    book.begin(batch_id)
    book.begin(batch_id)
    return book.read()


def complete_batch(spark: SparkSession, data_dir: str,
                   batch_id: str = "2025-08") -> DataFrame:
    """Close a batch's in-progress rows in the stored ledger."""
    book = _stored_ledger(spark, data_dir, "complete-batch")
    book.complete(batch_id)
    return book.read()


def reset_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty the stored ledger on request, keeping its schema."""
    book = _stored_ledger(spark, data_dir, "reset-ledger")
    book.reset()
    return book.read()


def log_batch_event(spark: SparkSession, data_dir: str,
                    batch_id: str = "2025-09") -> DataFrame:
    """Append a load event for a batch to the stored event log."""
    book = ledger.Ledger(_lakehouse(spark, "event-log"))
    book.adopt_events(LandingTables(spark, data_dir).read("batch_events"))
    book.log_event(batch_id)
    return book.events()


def environment_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create layers, ledger, event log and typed empty tables if missing.

    Returns one row per table: layer, name, whether this run created it and
    its row count.  Existing tables are left untouched.
    """
    lh = _lakehouse(spark, "environment")
    created = setup.ensure_environment(lh)
    rows = [(layer, name, made) for (layer, name), made in created.items()]
    listing = spark.createDataFrame(rows, "layer string, table_name string, created boolean")
    counts = None
    for layer, name, _ in rows:
        c = lh.read(layer, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return listing.join(counts, ["layer", "table_name"])


# -- streaming -------------------------------------------------------------------

def _stream_of(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return triggers.table_stream(spark, f"{data_dir.rstrip('/')}/{name}.parquet",
                                 LANDING_SCHEMAS[name])


def stream_file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch the landing listing; load each batch once its flag arrives."""
    pipe = _pipeline(spark, data_dir, "file-arrivals")
    return triggers.watch_landing(
        _stream_of(spark, data_dir, "landing_files"), pipe.lh,
        f"{pipe.lh.root}/_checkpoints/landing", pipe.load_batch)


def stream_table_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process appended event-log rows; one load per event."""
    pipe = _pipeline(spark, data_dir, "table-appends")
    return triggers.watch_events(
        _stream_of(spark, data_dir, "batch_events"), pipe.lh,
        f"{pipe.lh.root}/_checkpoints/events", pipe.load_batch)


def streaming_results_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep silver race results current from a result stream."""
    store = _lakehouse(spark, "live-silver")
    return live.stream_results_to_silver(
        spark, _stream_of(spark, data_dir, "race_results"), store,
        f"{store.root}/_checkpoints/results")


def streaming_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep driver standings current while results and sprints stream in."""
    store = _lakehouse(spark, "live-standings")
    drivers = model(spark, data_dir).dim_drivers
    return live.stream_standings(
        spark, _stream_of(spark, data_dir, "race_results"),
        _stream_of(spark, data_dir, "sprint_results"), drivers, store,
        f"{store.root}/_checkpoints/standings")


def driver_versus_car(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Each driver's own strength, apart from that of their cars."""
    return strengths.driver_versus_car(model(spark, data_dir, store).results, _lakehouse(spark, "strengths"))


def title_odds(spark: SparkSession, data_dir: str, season: int = 2025, last_batch: str = "2025-06") -> DataFrame:
    """How likely each driver is to win the running season, from the batches up to
    ``last_batch`` and the whole calendar."""
    landing = LandingTables(spark, data_dir)
    return forecast.title_odds(StarModel(forecast.LandingUpTo(landing, last_batch)), StarModel(landing).races, season)


def stream_results_with_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race results published with their race while both feeds stream in."""
    store = _lakehouse(spark, "results-with-race")
    return live.stream_results_with_race(
        spark, _stream_of(spark, data_dir, "race_results"), _stream_of(spark, data_dir, "races"),
        store, f"{store.root}/_checkpoints/results-with-race")


# -- ratings and models ------------------------------------------------------------

def elo_driver_rating(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Sequential pairwise rating of drivers, race by race."""
    return models.elo_driver_rating(model(spark, data_dir, store).race_fact,
                                    _lakehouse(spark, "elo"))


def podium_probability_model(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Podium probability of held-out entries from grid, team and driver form."""
    return models.podium_probability_model(model(spark, data_dir, store).race_fact, _lakehouse(spark, "podium"))


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts per column before and after the key filter, and keys seen
    more than once before and after the dedup, for every landing entity, as
    stored by a full refresh."""
    pipe = _pipeline(spark, data_dir, "quality", build_gold=False, report=True)
    pipe.full_refresh()
    return pipe.quality_report().select("table_name", "stage", "check",
                                        "column_name", "value")


def pole_to_win_conversion(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Share of starts from grid slot 1 that each driver converted to wins."""
    m = model(spark, data_dir, store)
    return analytics.pole_to_win_conversion(m.race_fact, m.dim_drivers)


def rolling_form(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Points over each driver's last five race entries, entry by entry."""
    return analytics.rolling_form(model(spark, data_dir, store).race_fact)
