"""Readers and the table store on small files the tests write themselves.

The rows below are made up for the tests (one deliberately malformed value
per case)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitlane.plans.entities import ENTITIES
from pitlane.session import fresh_folder
from pitlane.sources import schemas
from pitlane.sources.lakehouse import Lakehouse
from pitlane.sources.quarantine import quarantine_report, read_quarantined
from pitlane.sources.readers import (LandingFiles, LandingTables, scan_csv,
                                     scan_json_multiline, with_lineage)

HEADER = "circuitId,url,circuitName,lat,long,locality,country\n"
GOOD = "monza,u1,autodromo,45.6,9.28,monza,Italy\n"
BAD = "spa,u2,spa circuit,abc,5.97,stavelot,Belgium\n"


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_fail_fast_permissive_and_drop(spark, tmp_path):
    f = tmp_path / "2025-01" / "circuits-p000.csv"
    _write(f, HEADER + GOOD + BAD)
    with pytest.raises(Exception):
        scan_csv(spark, str(f), schemas.CIRCUITS).collect()
    lenient = scan_csv(spark, str(f), schemas.CIRCUITS, mode="PERMISSIVE").collect()
    assert [r.lat for r in lenient] == [45.6, None]
    dropped = scan_csv(spark, str(f), schemas.CIRCUITS, mode="DROPMALFORMED").collect()
    assert [r.circuitId for r in dropped] == ["monza"]


def test_header_names_are_checked(spark, tmp_path):
    f = tmp_path / "swapped.csv"
    _write(f, "url,circuitId,circuitName,lat,long,locality,country\n" + GOOD)
    with pytest.raises(Exception):
        scan_csv(spark, str(f), schemas.CIRCUITS).collect()


def test_folder_batches_and_lineage(spark, tmp_path):
    _write(tmp_path / "2025-01" / "circuits-p000.csv", HEADER + GOOD)
    _write(tmp_path / "2025-02" / "circuits-p000.csv",
           HEADER + "spa,u2,  spa  circuit,50.4,5.97,stavelot,Belgium\n")
    rows = with_lineage(LandingFiles(spark, str(tmp_path)).read("circuits")).collect()
    got = {r.circuitId: (r.batch_id, r.circuitName, r.data_source.endswith("circuits-p000.csv"))
           for r in rows}
    assert got == {"monza": ("2025-01", "autodromo", True),
                   "spa": ("2025-02", "  spa  circuit", True)}
    empty = LandingFiles(spark, str(tmp_path)).read("drivers", "2025-01")
    assert empty.count() == 0 and "batch_id" in empty.columns


def test_tables_without_a_declared_column_are_refused(spark, tmp_path):
    spark.createDataFrame([("monza", "2025-01")], "circuitId string, batch_id string").write.parquet(
        str(tmp_path / "circuits.parquet"))
    with pytest.raises(ValueError, match="circuitName"):
        LandingTables(spark, str(tmp_path)).read("circuits")


def test_multiline_array_gives_a_row_per_element(spark, tmp_path):
    f = tmp_path / "2025-03" / "sprints" / "p000.json"
    _write(f, '[\n  {"driverId": "a", "points": 8.0, "season": 2024, "round": 1},\n'
              '  {"driverId": "b", "points": 0.5, "season": 2024, "round": 1}\n]\n')
    rows = scan_json_multiline(spark, str(f), schemas.SPRINTS).collect()
    assert [(r.driverId, r.points) for r in rows] == [("a", 8.0), ("b", 0.5)]


def test_replace_partition_never_duplicates_and_can_empty(spark):
    lh = Lakehouse(spark, fresh_folder(spark, "test-replace"))
    rows = spark.createDataFrame([("a", "2025-01"), ("b", "2025-02"), ("c", "2025-02")],
                                 "k string, batch_id string")
    lh.write(rows, "bronze", "t", partition_by=["batch_id"])
    for _ in range(2):
        lh.replace_partition(rows.where(F.col("batch_id") == "2025-02"), "bronze", "t",
                             "batch_id", "2025-02")
    assert sorted(tuple(r) for r in lh.read("bronze", "t").collect()) == [
        ("a", "2025-01"), ("b", "2025-02"), ("c", "2025-02")]
    lh.replace_partition(rows.limit(0), "bronze", "t", "batch_id", "2025-02")
    assert [tuple(r) for r in lh.read("bronze", "t").collect()] == [("a", "2025-01")]


def test_quarantine_keeps_bad_lines_verbatim(spark, tmp_path):
    good = '{"driverId": "a", "grid": 3, "season": 2024, "round": 1}'
    bad = '{"driverId": "b", "grid": "pit", "season": 2024, "round": 1}'
    _write(tmp_path / "2025-04" / "results" / "p000.json", good + "\n" + bad + "\n")
    store = Lakehouse(spark, fresh_folder(spark, "test-quarantine"))
    kept = read_quarantined(spark, f"{tmp_path}/*/results/*", ENTITIES["race_results"].schema,
                            store, "results").collect()
    assert [(r.driverId, r.grid, r.batch_id) for r in kept] == [("a", 3, "2025-04")]
    lines = store.read("bronze", "results_quarantine").collect()
    assert [(r.batch_id, r.line) for r in lines] == [("2025-04", bad)]
    assert [tuple(r) for r in quarantine_report(store, "results").collect()] == [("2025-04", 1)]
