"""Laws of the loads: incremental equals full refresh, replays change
nothing, batch replacement never duplicates, restore equals a prefix load."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from support import sf_dir
from pitlane import jobs
from pitlane.plans import gold, silver
from pitlane.plans.entities import ENTITIES, SILVER_COLUMNS
from pitlane.plans.ledger import Ledger, batch_folders
from pitlane.plans.loads import Pipeline
from pitlane.session import fresh_folder
from pitlane.sources.lakehouse import Lakehouse
from pitlane.sources.readers import LandingFiles, LandingTables

SMALL = "sf0.001"


def _bag(df, cols=None):
    return Counter(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_incremental_equals_full_refresh(spark):
    diff = jobs.incremental_vs_full_diff(spark, sf_dir(SMALL))
    assert diff.count() == 0


def test_reload_changes_no_silver_row(spark):
    landing = LandingTables(spark, sf_dir(SMALL))
    pipe = jobs._pipeline(spark, sf_dir(SMALL), "test-reload",
                          entities=["race_results"], build_gold=False)
    pipe.run_pending()
    before = pipe.lh.read("silver", "results")
    before_rows = _bag(before, SILVER_COLUMNS["race_results"] + ["created_timestamp"])
    pipe.load_batch("2025-03")
    after = pipe.lh.read("silver", "results")
    assert _bag(after, SILVER_COLUMNS["race_results"] + ["created_timestamp"]) == before_rows
    expected = silver.silver_results(landing.read("race_results"))
    assert _bag(after, SILVER_COLUMNS["race_results"]) == _bag(expected)


def test_bronze_replace_batch_keeps_multiplicity(spark):
    got = jobs.bronze_replace_batch(spark, sf_dir(SMALL))
    landing = LandingTables(spark, sf_dir(SMALL)).read("race_results")
    want = landing.where(F.col("batch_id") != "2025-12")
    assert _bag(got) == _bag(want.select(*got.columns))


def test_restore_equals_prefix_of_batches(spark):
    got = jobs.restore_to_batch(spark, sf_dir(SMALL), "2025-06")
    rows = LandingTables(spark, sf_dir(SMALL)).read("race_results")
    want = silver.silver_results(rows.where(F.col("batch_id") <= "2025-06"))
    assert _bag(got) == _bag(want)


def test_resume_after_crash_completes_everything(spark):
    ledger = jobs.incremental_resume_after_crash(spark, sf_dir(SMALL))
    rows = {r.batch_id: r.status for r in ledger.collect()}
    assert set(rows.values()) == {"completed"}
    landing = LandingTables(spark, sf_dir(SMALL))
    folders = {r[0] for r in batch_folders(landing.listing()).collect()}
    tracked = {r[0] for r in landing.read("batch_control").select("batch_id").collect()}
    assert set(rows) == folders | tracked


def test_dim_races_incremental_equals_full(spark):
    got = jobs.dim_races_incremental(spark, sf_dir(SMALL))
    assert _bag(got) == _bag(jobs.dim_races(spark, sf_dir(SMALL)))


def test_key_bucket_layout_is_chosen_once(spark):
    lh = Lakehouse(spark, fresh_folder(spark, "test-layout"))
    landing = LandingTables(spark, sf_dir(SMALL))
    assert Pipeline(spark, landing, lh, key_buckets=4).key_buckets == 4
    assert Pipeline(spark, landing, lh).key_buckets == 4
    with pytest.raises(ValueError):
        _ = Pipeline(spark, landing, lh, key_buckets=2).key_buckets


def _landing_area(spark, root: str, batches: list[str]) -> str:
    """Folder ``root`` with the tables' rows of some batches as landing files;
    the second batch has no circuits."""
    landing = LandingTables(spark, sf_dir(SMALL))
    for name, entity in ENTITIES.items():
        rows = landing.read(name).cache()
        for batch in batches:
            if (name, batch) == ("circuits", batches[1]):
                continue
            out = rows.where(F.col("batch_id") == batch).select(*entity.landing_columns)
            if entity.fmt == "csv":
                (out.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
                    .option("ignoreTrailingWhiteSpace", False).csv(f"{root}/{batch}/{name}"))
            elif entity.fmt == "jsonl":
                out.write.json(f"{root}/{batch}/{entity.files.split('/')[0].split('*')[0].strip('{')}")
            else:
                (out.agg(F.to_json(F.collect_list(F.struct("*")), {"pretty": "true"})).write
                    .text(f"{root}/{batch}/sprints"))
        rows.unpersist()
    (landing.read("nationality_regions").write.option("header", True)
            .csv(f"{root}/nationality_regions.csv"))
    return root


def test_landing_files_load_like_tables(spark, tmp_path):
    batches = ["2025-01", "2025-02"]
    root = _landing_area(spark, str(tmp_path / "landing"), batches)
    full = jobs.full_refresh_load(spark, root, files=True)
    tables = LandingTables(spark, sf_dir(SMALL))
    clean = [silver.clean(n, tables.read(n).where(F.col("batch_id").isin(batches)))
             for n in ("race_results", "sprint_results")]
    want = _bag(gold.fact_session_result(*clean))
    assert _bag(full) == want
    # one lasting store, a batch named by hand, then whatever is pending
    store = str(tmp_path / "lake")
    jobs.incremental_batch_load(spark, root, store, batch_id=batches[0], files=True)
    assert _bag(jobs.incremental_batch_load(spark, root, store, files=True)) == want


def test_wrong_landing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.full_refresh_load(spark, str(tmp_path / "nowhere"), files=True)
    with pytest.raises(FileNotFoundError):
        LandingFiles(spark, str(tmp_path)).read("drivers", "2025-01")


def test_broken_overwrite_leaves_table_and_ledger(spark):
    root = fresh_folder(spark, "test-broken")
    lh = Lakehouse(spark, root)
    lh.write(spark.range(6), "silver", "drivers")
    Ledger(lh).begin("2025-01")
    broken = spark.range(9).select(F.raise_error(F.lit("made up for the test")).cast("long").alias("id"))
    for layer, name in (("silver", "drivers"), ("control", "batch_control")):
        with pytest.raises(Exception, match="made up"):
            lh.write(broken, layer, name)
    again = Lakehouse(spark, root)
    assert again.read("silver", "drivers").count() == 6
    assert [r.status for r in Ledger(again).read().collect()] == ["in_progress"]


def test_gathered_rows_are_written_without_moving_them(spark, tmp_path):
    lh = Lakehouse(spark, str(tmp_path))
    rows = spark.range(300).select("id", (F.col("id") % 3 + 2000).cast("int").alias("season"))
    lh.write(rows, "silver", "t", partition_by=["season"])
    lh.write(lh.read("silver", "t"), "gold", "t", partition_by=["season"], gathered=True)
    assert sorted(map(tuple, lh.read("gold", "t").collect())) == sorted(map(tuple, rows.collect()))
    files = lh.read("gold", "t").inputFiles()
    assert len(files) == 3


def test_late_corrections_leave_stored_files_alone(spark):
    """A batch that corrects old seasons writes its own rows, not those seasons."""
    pipe = jobs._pipeline(spark, sf_dir(SMALL), "test-late", entities=["race_results", "sprint_results"])
    pipe.load_batch("2025-01")
    tables = [("silver", "results"), ("gold", "fact_session_result")]
    before = [set(pipe.lh.read(*table).inputFiles()) for table in tables]
    pipe.load_batch("2025-03")
    for table, files in zip(tables, before):
        assert files < set(pipe.lh.read(*table).inputFiles())
    rows = LandingTables(spark, sf_dir(SMALL)).read("race_results").where("batch_id in ('2025-01', '2025-03')")
    assert _bag(pipe.lh.read("silver", "results"), SILVER_COLUMNS["race_results"]) == _bag(silver.silver_results(rows))


def test_merged_rows_replace_stored_ones(spark):
    lh = Lakehouse(spark, fresh_folder(spark, "test-merge"))

    def rows(*found):
        return spark.createDataFrame(found, "k string, v int, season int, key_bucket int")
    by = ["season", "key_bucket"]
    lh.write(rows(*[(f"k{i}", i, 2000 + i % 2, 0) for i in range(5000)], (None, 1, 2000, 0)), "silver", "t", by)
    want = {(f"k{i}", 2000 + i % 2): i for i in range(5000)} | {(None, 2000): 1}
    for found in ([("k2", -1, 2000, 0), (None, None, 2000, 0), ("new", 7, 2002, 0)],
                  [("k2", -2, 2000, 0), ("k3", -3, 2001, 0), ("new", 8, 2002, 0)],
                  [("other", 1, 2000, 0)],
                  [(f"k{i}", -i, 2000 + i % 2, 0) for i in range(4000)]):      # too many to keep apart
        lh.merge(rows(*found), "silver", "t", ["k", "season"], by)
        want |= {(k, season): v for k, v, season, _ in found}
        assert _bag(lh.read("silver", "t"), ["k", "season", "v"]) == Counter((*k, v) for k, v in want.items())
    assert lh.current("silver", "t").endswith("rows-000002")
    lh.merge(rows(("k2", 5, 2000, 0), ("k3", 6, 2001, 0)), "silver", "t", ["k", "season"], by)
    lh.overwrite_partitions(rows(("only", 1, 2000, 0)), "silver", "t", by)
    want = {k: v for k, v in want.items() if k[1] != 2000} | {("k3", 2001): 6, ("only", 2000): 1}
    assert _bag(lh.read("silver", "t"), ["k", "season", "v"]) == Counter((*k, v) for k, v in want.items())


def test_differences_of_facts_are_listed(spark):
    """Values that moved to another column, changed, or whose row is on one side only;
    sessions that are the same on both sides aren't compared row by row."""
    fact = silver.silver_results(LandingTables(spark, sf_dir(SMALL)).read("race_results"))
    fact = gold.fact_session_result(fact, fact.limit(0)).where("driver_id is not null").limit(400).localCheckpoint()
    grid, points, gone, *_ = fact.orderBy("season", "round", "driver_id").collect()[::60]

    def at(row):
        return (F.col("driver_id") == row.driver_id) & (F.col("season") == row.season) & (F.col("round") == row["round"])
    full = fact.withColumns({"grid": F.when(at(grid), None).otherwise(F.col("grid")),
                             "laps": F.when(at(grid), 5).otherwise(F.col("laps"))})
    other = fact.withColumns({"grid": F.when(at(grid), 5).otherwise(F.col("grid")),
                              "laps": F.when(at(grid), None).otherwise(F.col("laps")),
                              "points": F.when(at(points), F.lit(-1).cast("float")).otherwise(F.col("points"))}).where(~at(gone))
    found = {(r.driver_id, r.season, r["round"]): r.side for r in jobs.fact_differences(full, other).collect()}
    assert found == {(r.driver_id, r.season, r["round"]): side for r, side in (
        (grid, "both_differ"), (points, "both_differ"), (gone, "full_only"))}
    assert jobs._differing_sessions(full, other).count() == len({(r.season, r["round"]) for r in (grid, points, gone)})
    assert jobs.fact_differences(full, full).isEmpty()


def test_repeated_keys_are_counted_before_and_after_cleaning(spark):
    landing = LandingTables(spark, sf_dir(SMALL)).read("race_results").where("season is not null and round is not null")
    keys = ENTITIES["race_results"].keys
    want = landing.groupBy(*keys).count().where("count > 1").count()
    pipe = jobs._pipeline(spark, sf_dir(SMALL), "test-report", entities=["race_results"], build_gold=False, report=True)
    pipe.full_refresh()
    found = {r.stage: r.value for r in pipe.quality_report().where("check = 'duplicate_keys'").collect()}
    assert want and found == {"before_dedup": want, "after_dedup": 0}
    assert pipe.lh.read("staging", "race_results_landed_repeated").count() == want      # only their rows are grouped


def test_first_partition_is_written_where_its_rows_are(spark):
    lh = Lakehouse(spark, fresh_folder(spark, "test-in-place"))
    rows = spark.range(300).repartition(3).withColumn("batch_id", F.lit("2025-01"))
    lh.replace_partition(rows, "bronze", "t", "batch_id", "2025-01")
    assert len(lh.read("bronze", "t").inputFiles()) == 3
    assert lh.read("bronze", "t").where("batch_id = '2025-01'").count() == 300
