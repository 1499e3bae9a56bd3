"""Streams end where the batch jobs end, whatever the micro-batch split."""

from __future__ import annotations

from collections import Counter

from support import sf_dir
from pitlane import jobs
from pitlane.session import fresh_folder
from pitlane.sources.lakehouse import Lakehouse
from pitlane.sources.readers import LANDING_SCHEMAS, LandingTables
from pitlane.streaming import live

SMALL = "sf0.001"


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_live_silver_equals_batch_silver(spark):
    got = jobs.streaming_results_to_silver(spark, sf_dir(SMALL))
    assert _bag(got) == _bag(jobs.silver_results(spark, sf_dir(SMALL)))


def test_live_silver_does_not_depend_on_the_split(spark, tmp_path):
    # The same rows arrive as three files, so as three micro-batches.
    rows = LandingTables(spark, sf_dir(SMALL)).read("race_results")
    folder = str(tmp_path / "feed")
    for i, part in enumerate(rows.randomSplit([1.0, 1.0, 1.0], seed=7)):
        part.coalesce(1).write.parquet(f"{folder}/part{i}")
    stream = (spark.readStream.schema(LANDING_SCHEMAS["race_results"])
                   .option("maxFilesPerTrigger", 1)
                   .option("recursiveFileLookup", True).parquet(folder))
    store = Lakehouse(spark, fresh_folder(spark, "test-split"))
    got = live.stream_results_to_silver(spark, stream, store, f"{store.root}/_cp")
    assert _bag(got) == _bag(jobs.silver_results(spark, sf_dir(SMALL)))


def test_live_standings_equal_batch_standings(spark):
    got = jobs.streaming_standings(spark, sf_dir(SMALL))
    assert _bag(got) == _bag(jobs.driver_standings(spark, sf_dir(SMALL)))


def test_tables_stored_as_folders_stream_like_files(spark, tmp_path):
    rows = LandingTables(spark, sf_dir(SMALL)).read("race_results")
    rows.repartition(3).write.parquet(str(tmp_path / "race_results.parquet"))
    got = jobs.streaming_results_to_silver(spark, str(tmp_path))
    assert _bag(got) == _bag(jobs.silver_results(spark, sf_dir(SMALL)))
