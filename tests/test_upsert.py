"""Upsert cases: insert, guarded update, stale rows, NULL overwrite, NULL
keys, untouched keys, restricted columns, duplicate source keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitlane.operators.upsert import (DuplicateSourceKeys, add_audit_stamps,
                                      assert_unique_keys, update_matched, upsert,
                                      upsert_few, upsert_ranked)

T0 = dt.datetime(2025, 1, 1)
T1 = dt.datetime(2025, 2, 1)
SCHEMA = "k string, v int, batch_id string"


def _target(spark, rows):
    return add_audit_stamps(spark.createDataFrame(rows, SCHEMA), F.lit(T0))


def _key(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def _rows(df):
    return sorted(((r.k, r.v, r.batch_id, r.created_timestamp, r.updated_timestamp)
                   for r in df.collect()), key=_key)


def test_guarded_upsert_cases(spark):
    target = _target(spark, [("a", 10, "2025-01"), ("b", 1, "2025-03"),
                             ("c", 5, "2025-01"), (None, 7, "2025-01")])
    source = spark.createDataFrame(
        [("a", None, "2025-02"),   # newer with a NULL: overwrites
         ("b", 2, "2025-02"),      # older than stored: ignored
         ("d", 4, "2025-02"),      # new key: inserted
         (None, 8, "2025-02")],    # NULL key matches NULL key
        SCHEMA)
    merged = upsert(target, source, ["k"], version="batch_id", now=F.lit(T1))
    assert _rows(merged) == sorted([
        ("a", None, "2025-02", T0, T1), ("b", 1, "2025-03", T0, T0),
        ("c", 5, "2025-01", T0, T0), ("d", 4, "2025-02", T1, T1),
        (None, 8, "2025-02", T0, T1)], key=_key)


def test_same_batch_again_keeps_created(spark):
    target = _target(spark, [("a", 10, "2025-01")])
    source = spark.createDataFrame([("a", 11, "2025-01")], SCHEMA)
    merged = upsert(target, source, ["k"], version="batch_id", now=F.lit(T1))
    assert _rows(merged) == [("a", 11, "2025-01", T0, T1)]


def test_update_cols_limits_changes(spark):
    target = _target(spark, [("a", 10, "2025-01")])
    source = spark.createDataFrame([("a", 30, "2025-03")], SCHEMA)
    merged = upsert(target, source, ["k"], version="batch_id",
                    update_cols=["v"], now=F.lit(T1))
    assert _rows(merged) == [("a", 30, "2025-01", T0, T1)]


def test_any_order_gives_latest(spark):
    batches = [("a", 10, "2025-01"), ("a", 30, "2025-03"), ("a", 20, "2025-02")]
    table = None
    for row in batches:
        src = spark.createDataFrame([row], SCHEMA)
        table = (add_audit_stamps(src, F.lit(T0)) if table is None else
                 upsert(table, src, ["k"], version="batch_id", now=F.lit(T1)))
    assert [(r.v, r.batch_id) for r in table.collect()] == [(30, "2025-03")]


def test_duplicate_source_keys_rejected(spark):
    source = spark.createDataFrame([("a", 1, "2025-01"), ("a", 2, "2025-01")], SCHEMA)
    with pytest.raises(DuplicateSourceKeys):
        assert_unique_keys(source, ["k"])


def test_ranked_merge_ignores_split(spark):
    order = [F.col("batch_id").desc(), F.col("v").asc_nulls_last()]
    rows = [("a", 5, "2025-01"), ("a", 3, "2025-01"), ("b", None, "2025-02"),
            ("b", 1, "2025-02")]
    empty = add_audit_stamps(spark.createDataFrame([], SCHEMA), F.lit(T0))
    one_shot = upsert_ranked(empty, spark.createDataFrame(rows, SCHEMA), ["k"],
                             order, F.lit(T0))
    split = add_audit_stamps(spark.createDataFrame([], SCHEMA), F.lit(T0))
    for row in reversed(rows):
        split = upsert_ranked(split, spark.createDataFrame([row], SCHEMA), ["k"],
                              order, F.lit(T0))
    def biz(df):
        return sorted((r.k, r.v, r.batch_id) for r in df.collect())
    assert biz(one_shot) == biz(split) == [("a", 3, "2025-01"), ("b", 1, "2025-02")]


def test_update_matched_never_inserts(spark):
    ledger = spark.createDataFrame(
        [("2025-08", "in_progress"), ("2025-08", "in_progress"), ("2025-07", "completed")],
        "batch_id string, status string")
    hit = spark.createDataFrame([("2025-08",), ("2025-99",)], "batch_id string")
    out = update_matched(ledger, ["batch_id"], hit, F.col("status") == "in_progress",
                         {"status": F.lit("completed")})
    assert sorted(tuple(r) for r in out.collect()) == [
        ("2025-07", "completed"), ("2025-08", "completed"), ("2025-08", "completed")]


def test_upsert_of_few_rows_equals_upsert_and_leaves_the_others_in_place(spark):
    target = spark.createDataFrame([("a", 1, "2025-01"), ("b", 2, "2025-03"), (None, 3, "2025-01"), ("d", 4, "2025-01")],
                                   "k string, v int, batch_id string")
    source = spark.createDataFrame([("a", None, "2025-02"), ("b", 9, "2025-02"), (None, 8, "2025-02"), ("e", 5, "2025-02")],
                                   "k string, v int, batch_id string")
    merged = upsert_few(target, source, ["k"], version="batch_id")
    assert merged.columns == target.columns
    want = {("a", None, "2025-02"), ("b", 2, "2025-03"), (None, 8, "2025-02"), ("d", 4, "2025-01"), ("e", 5, "2025-02")}
    assert {tuple(r) for r in merged.collect()} == want and merged.count() == len(want)
    assert {tuple(r) for r in upsert(target, source, ["k"], version="batch_id").collect()} == want
    kept = merged._jdf.queryExecution().executedPlan().toString().split("Union")[1]
    assert "BroadcastHashJoin" in kept.split("FullOuter")[0]
