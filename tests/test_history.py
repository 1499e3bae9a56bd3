"""Earlier states, withdrawn batches and what batches change in the standings."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from support import sf_dir
from pitlane import jobs
from pitlane.plans import changes
from pitlane.plans.model import StarModel, StoredModel
from pitlane.session import fresh_folder
from pitlane.sources.lakehouse import Lakehouse
from pitlane.sources.readers import LandingTables

SMALL = "sf0.001"


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


class Some:
    """Landing tables with the rows of some batches only."""

    def __init__(self, landing, condition):
        self.landing, self.condition = landing, condition

    def read(self, name, batch_id=None):
        rows = self.landing.read(name, batch_id)
        return rows.where(self.condition) if "batch_id" in rows.columns else rows


def _wide(model):
    return jobs.analytics.session_results_wide(model.fact, model.dim_races, model.dim_drivers, model.dim_constructors)


@pytest.fixture(scope="module")
def loaded(spark):
    """A store into which all batches were loaded one by one, standings tracked."""
    store = fresh_folder(spark, "test-history")
    pipe = jobs._pipeline(spark, sf_dir(SMALL), "x", store, track_standings=True)
    for batch in jobs.landing_batches(spark, sf_dir(SMALL), jobs.LANDING_ENTITIES):
        pipe.load_batch(batch)
    return store


def test_changes_follow_the_standings_batch_by_batch(spark, loaded):
    landing = LandingTables(spark, sf_dir(SMALL))
    found = Lakehouse(spark, loaded).read("gold", changes.CHANGES).select(*changes.COLUMNS)
    before = {}
    want = []
    for batch in jobs.landing_batches(spark, sf_dir(SMALL), ["drivers", "race_results", "sprint_results"]):
        m = StarModel(Some(landing, F.col("batch_id") <= batch))
        now = {(r.season, r.driver_id): (r.standing, r.race_starts, r.total_points, r.number_of_wins)
               for r in jobs.standings.driver_standings(m.fact, m.dim_drivers).collect()}
        for key, new in now.items():
            old = before.get(key, (None,) * 4)
            if old[1:] != new[1:]:
                want.append((batch, *key, *(x for pair in zip(old, new) for x in pair)))
        before = now
    assert _bag(found) == Counter(want)


def test_stored_gold_serves_queries_without_cleaning(spark, loaded):
    got = jobs.driver_standings(spark, "", loaded)
    assert _bag(got) == _bag(jobs.driver_standings(spark, sf_dir(SMALL)))
    plan = jobs.standings.driver_standings(*(getattr(StoredModel(Lakehouse(spark, loaded)), n) for n in ("fact", "dim_drivers")))
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert "row_number" not in text and "initcap" not in text


def test_repeated_load_adds_no_change_and_withdrawal_can_be_undone(spark, loaded):
    lh = Lakehouse(spark, loaded)
    recorded = _bag(lh.read("gold", changes.CHANGES))
    whole = _bag(_wide(StoredModel(lh)))
    pipe = jobs._pipeline(spark, sf_dir(SMALL), "x", loaded, track_standings=True)
    pipe.load_batch("2025-05")
    assert _bag(lh.read("gold", changes.CHANGES)) == recorded

    landing = LandingTables(spark, sf_dir(SMALL))
    others = StarModel(Some(landing, F.col("batch_id") != "2025-05"))
    for _ in range(2):                          # again changes nothing
        pipe.withdraw_batch("2025-05")
        assert _bag(_wide(StoredModel(lh))) == _bag(_wide(others))
        assert lh.read("bronze", "race_results").where("batch_id = '2025-05'").isEmpty()
    assert _bag(jobs.standings.driver_standings(others.fact, others.dim_drivers)) == _bag(
        lh.read("gold", "driver_standings").select(*jobs.standings.DRIVER_COLUMNS))
    assert pipe.pending() == "2025-05"
    pipe.run_pending()
    assert _bag(_wide(StoredModel(lh))) == whole


def test_partition_lost_in_a_crash_is_rebuilt(spark):
    """A load broke off while it swapped a season's partition in."""
    feeds = ["race_results", "sprint_results"]
    store = fresh_folder(spark, "test-crash")
    pipe = jobs._pipeline(spark, sf_dir(SMALL), "x", store, entities=feeds)
    running = LandingTables(spark, sf_dir(SMALL)).read("race_results").where("season = 2025 and round is not null")
    first, second, *_ = sorted({r.batch_id for r in running.collect()} - {"2025-01"})
    for batch in ("2025-01", first):
        pipe.load_batch(batch)
    pipe.ledger.begin(second)
    for layer, table in (("silver", "results"), ("gold", "fact_session_result")):
        fs, lost = pipe.lh._fs(f"{pipe.lh.current(layer, table)}/season=2025")
        assert fs.delete(lost, True)
    again = jobs._pipeline(spark, sf_dir(SMALL), "x", store, entities=feeds)
    again.resume(second)
    want = StarModel(LandingTables(spark, sf_dir(SMALL)))
    assert _bag(again.fact()) == _bag(want.fact)


def test_standings_at_a_moment_ignore_later_batches(spark):
    landing = LandingTables(spark, sf_dir(SMALL))
    done = {r.batch_id for r in landing.read("batch_control").collect()
            if r.status == "completed" and str(r.updated_timestamp) <= "2025-06-15 00:00:00"}
    assert done
    m = StarModel(Some(landing, F.col("batch_id").isin(sorted(done))))
    got = jobs.standings_as_of_time(spark, sf_dir(SMALL))
    for kind, table in (("driver", jobs.standings.driver_standings(m.fact, m.dim_drivers)),
                        ("constructor", jobs.standings.constructor_standings(m.fact, m.dim_constructors))):
        own = got.where(F.col("kind") == kind).select(
            *[F.col({f"{kind}_id": "id", f"{kind}_name": "name"}.get(c, c)) for c in table.columns])
        assert _bag(own) == _bag(table)
    assert jobs.standings_as_of_time(spark, sf_dir(SMALL), "2001-01-01 00:00:00").count() == 0


def test_dimension_history_ends_in_the_dimensions(spark):
    got = jobs.dimension_history(spark, sf_dir(SMALL)).cache()
    now = got.where("is_current")
    for kind in ("driver", "constructor"):
        dim = getattr(jobs, f"dim_{kind}s")(spark, sf_dir(SMALL))
        assert _bag(now.where(F.col("kind") == kind).select("id", "name", "nationality", "region")) == _bag(
            dim.select(f"{kind}_id", f"{kind}_name", "nationality", "region"))
    assert got.where("valid_to <= valid_from or is_current <> (valid_to is null)").isEmpty()


def test_versions_begin_where_the_cleaned_row_changes(spark):
    rows = [("a", "Red", "Dutch", "2025-01"), ("a", "Red", "DUTCH", "2025-02"), ("a", "Blue", "dutch", "2025-04"),
            ("a", "Red", "Dutch", "2025-05"), ("a", "Zed", "Dutch", "2025-05"), (None, "X", None, "2025-01"), (None, "X", None, "2025-03")]
    table = spark.createDataFrame([(i, n, c, "u", b) for i, n, c, b in rows],
                                  "constructorId string, name string, nationality string, url string, batch_id string")
    got = jobs.history.entity_versions("constructor", table)
    assert _bag(got) == Counter([
        ("constructor", "a", "Red", "Dutch", "2025-01", "2025-04", False),
        ("constructor", "a", "Blue", "Dutch", "2025-04", "2025-05", False),
        ("constructor", "a", "Red", "Dutch", "2025-05", None, True),
        ("constructor", None, "X", None, "2025-01", None, True)])


def test_batches_that_miss_the_threshold_stay_out(spark):
    store = fresh_folder(spark, "test-gate")
    landing = LandingTables(spark, sf_dir("sf0.01"))
    rows = {name: landing.read(name).select("batch_id", *cols).collect() for name, cols in (
        ("race_results", ["season", "round", "driverId", "constructorId"]), ("drivers", ["driverId"]))}
    known, want = set(), []
    for batch in jobs.landing_batches(spark, sf_dir("sf0.01"), jobs.LANDING_ENTITIES):
        own = {r.driverId for r in rows["drivers"] if r.batch_id == batch}
        results = [r for r in rows["race_results"] if r.batch_id == batch]
        failed = sum(None in r[1:] or r.driverId not in known | own for r in results)
        want.append((batch, len(results), failed, failed <= 0.02 * len(results)))
        if want[-1][3]:
            known |= own
    got = jobs.gated_batch_load(spark, sf_dir("sf0.01"), store=store)
    assert sorted(tuple(r)[:4] for r in got.collect()) == want
    assert {True, False} == {w[3] for w in want}
    passed = StarModel(Some(landing, F.col("batch_id").isin([w[0] for w in want if w[3]])))
    assert _bag(StoredModel(Lakehouse(spark, store)).fact) == _bag(passed.fact)
