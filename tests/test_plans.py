"""Plan shapes that matter at scale: top-1 dedup cut before the shuffle,
partial aggregation, pushed filters and pruned columns, no Python UDFs in
the SQL paths, and season partition pruning on stored tables."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from support import sf_dir
from pitlane import jobs
from pitlane.plans import silver
from pitlane.session import fresh_folder
from pitlane.sources.lakehouse import Lakehouse
from pitlane.sources.readers import LandingTables
from pitlane.streaming import live


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_dedup_is_cut_before_the_shuffle(spark):
    plan = _formatted(jobs.model(spark, sf_dir("sf0.001")).results)
    assert "WindowGroupLimit" in plan
    partial = plan.index("WindowGroupLimit")
    assert partial < plan.rindex("Exchange")


def test_results_stored_by_season_are_moved_once_and_without_their_url(spark):
    rows = LandingTables(spark, sf_dir("sf0.001")).read("race_results")
    plan = _plan(silver.clean("race_results", rows, by_season=True))
    assert plan.count("Exchange") == 1 and "rangepartitioning(season" in plan
    assert "url" not in plan


def test_references_are_counted_in_one_pass(spark):
    plan = _plan(jobs.orphan_references(spark, sf_dir("sf0.001")))
    assert sum("FileScan" in line and "race_results.parquet" in line for line in plan.splitlines()) == 1


def test_both_standings_come_from_one_pass(spark):
    plan = _plan(jobs.standings_as_of_time(spark, sf_dir("sf0.001")))
    assert sum("FileScan" in line and "race_results.parquet" in line for line in plan.splitlines()) == 1


def test_dashboard_totals_list_ids_under_subtotals_where_they_are(spark):
    assert "Expand" not in _plan(jobs.dashboard_totals(spark, sf_dir("sf0.001")))


def test_points_still_available_are_summed_in_one_pass(spark):
    # A frame from the current session to the season's end is summed anew for each.
    plan = _plan(jobs.title_decider_round(spark, sf_dir("sf0.001"))).lower()
    assert set(re.findall(r"(\S+), unboundedfollowing", plan)) <= {"unboundedpreceding$()"}


def test_constructors_meet_where_their_race_is(spark):
    plan = _plan(jobs.constructor_head_to_head(spark, sf_dir("sf0.001")))
    assert plan.count("Exchange") == 2 and "Join" not in plan


def test_results_meet_their_race_in_the_order_they_are_stored(spark):
    m = jobs.model(spark, sf_dir("sf0.001"))
    results, races = (spark.createDataFrame([], df.schema) for df in (m.results, m.races))
    plan = _plan(live.with_race(results, races))
    assert plan.count("Exchange") == 1 and "rangepartitioning(season" in plan


def test_partitions_are_written_without_sorting_rows_first(spark):
    store = Lakehouse(spark, fresh_folder(spark, "test-unsorted"))
    spark.sql(f"CREATE TABLE unsorted (n INT, season INT) USING parquet PARTITIONED BY (season) LOCATION '{store.root}/t'")
    try:
        plan = spark.sql("EXPLAIN INSERT INTO unsorted SELECT CAST(id AS INT), CAST(id % 3 AS INT) FROM range(9)").first()[0]
    finally:
        spark.sql("DROP TABLE unsorted")
    assert "WriteFiles" in plan and "Sort" not in plan


def test_standings_aggregate_partially_and_stay_in_the_jvm(spark):
    df = jobs.driver_standings(spark, sf_dir("sf0.001"))
    plan = _formatted(df)
    assert "HashAggregate" in plan and "partial_count" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_batch_filter_and_columns_reach_the_scan(spark):
    rows = LandingTables(spark, sf_dir("sf0.001")).read("race_results", "2025-03")
    plan = _formatted(rows.select("driverId", "points"))
    assert "PushedFilters: [IsNotNull(batch_id), EqualTo(batch_id,2025-03)]" in plan
    assert "ReadSchema: struct<driverId:string,points:float,batch_id:string>" in plan


def test_late_arrivals_reads_two_columns(spark):
    plan = _formatted(jobs.late_arrivals(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<date:date,batch_id:string>" in plan


def test_stored_season_partitions_are_pruned(spark):
    lh = Lakehouse(spark, fresh_folder(spark, "test-prune"))
    rows = jobs.silver_results(spark, sf_dir("sf0.001"))
    lh.write(rows, "silver", "results", partition_by=["season"])
    sliced = lh.read("silver", "results").where(F.col("season").isin(2024, 2025))
    plan = _formatted(sliced)
    assert "PartitionFilters: [season" in plan and "IN (2024,2025)" in plan
    assert sliced.count() == rows.where(F.col("season").isin(2024, 2025)).count()
