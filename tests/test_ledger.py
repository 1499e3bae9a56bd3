"""Ledger operations on the stored control tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from support import sf_dir
from pitlane import jobs
from pitlane.plans.ledger import Ledger, next_batch
from pitlane.session import fresh_folder
from pitlane.sources.lakehouse import Lakehouse

SMALL = "sf0.001"


def _listing(spark, folders):
    rows = [(f"landing/{b}/races-p000.csv", 10, None) for b in folders]
    return spark.createDataFrame(
        rows + [("landing/tmp/x.json", 1, None), ("landing/2025-6/y.json", 1, None)],
        "path string, size_bytes bigint, modified_at timestamp")


def test_next_batch_skips_tracked_and_stuck(spark):
    listing = _listing(spark, ["2025-01", "2025-02", "2025-03", "2025-04"])
    ledger = spark.createDataFrame([("2025-01", "completed"), ("2025-02", "in_progress")],
                                   "batch_id string, status string")
    assert tuple(next_batch(listing, ledger).first()) == ("2025-03", "true")
    everything = spark.createDataFrame(
        [(b, "completed") for b in ("2025-01", "2025-02", "2025-03", "2025-04")],
        "batch_id string, status string")
    assert tuple(next_batch(listing, everything).first()) == ("", "false")
    assert tuple(next_batch(listing, None).first()) == ("2025-01", "true")


def test_begin_is_idempotent_and_refuses_empty(spark):
    book = Ledger(Lakehouse(spark, fresh_folder(spark, "test-ledger")))
    assert book.begin("2025-09") is True
    assert book.begin("2025-09") is False
    for bad in ("", None, "2025-9"):
        with pytest.raises(ValueError):
            book.begin(bad)
    assert book.read().count() == 1


def test_complete_and_reset(spark):
    ledger = jobs.complete_batch(spark, sf_dir(SMALL))
    rows = ledger.where(F.col("batch_id") == "2025-08").collect()
    assert len(rows) == 2 and {r.status for r in rows} == {"completed"}
    assert all(r.updated_timestamp >= r.created_timestamp for r in rows)
    assert ledger.count() == 9
    reset = jobs.reset_ledger(spark, sf_dir(SMALL))
    assert reset.count() == 0 and reset.columns == [
        "batch_id", "status", "created_timestamp", "updated_timestamp"]


def test_event_log_appends_only(spark):
    log = jobs.log_batch_event(spark, sf_dir(SMALL))
    rows = log.collect()
    assert len(rows) == 12
    assert sum(1 for r in rows if r.batch_id == 202509) == 2


def test_environment_setup_is_idempotent_and_keeps_rows(spark):
    from pitlane.plans.setup import ensure_environment
    lh = Lakehouse(spark, fresh_folder(spark, "test-setup"))
    first = ensure_environment(lh)
    assert all(first.values()) and len(first) == 19
    book = Ledger(lh)
    book.begin("2025-01")
    second = ensure_environment(lh)
    assert not any(second.values())
    assert [r.batch_id for r in book.read().collect()] == ["2025-01"]
    assert spark.table("control.batch_control").count() == 1
    fact_cols = spark.table("gold.fact_session_result").columns
    assert fact_cols[-2:] == ["season", "key_bucket"] and "is_win" in fact_cols
