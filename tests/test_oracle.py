"""Each query with reference SQL returns the same rows as DuckDB over the
same tables (as multisets), on the regular and on the odd tables."""

from __future__ import annotations

import os

import pytest

from support import assert_same_rows, duck, sf_dir
from pitlane import jobs

SQL_DIR = os.path.join(os.path.dirname(jobs.__file__), "plans", "sql")
NAMES = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, sf):
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        sql = fh.read()
    df = getattr(jobs, name)(spark, sf_dir(sf))
    assert_same_rows(df, duck(sf), sql)


def test_quality_report_counts(spark):
    rep = jobs.silver_quality_report(spark, sf_dir("odd")).toPandas()
    con = duck("odd")
    for table, keys in (("circuits", "circuitId"),
                        ("race_results", "driverId, constructorId, season, round")):
        after = rep[(rep.table_name == table) & (rep.stage == "after_dedup")]
        assert list(after.value) == [0]
        nulls = rep[(rep.table_name == table) & (rep.stage == "before_filter")
                    & (rep.column_name == "batch_id")]
        assert list(nulls.value) == [0]
    required = "season IS NOT NULL AND round IS NOT NULL"
    want = con.execute(
        "SELECT count(*) FROM (SELECT 1 FROM race_results WHERE " + required +
        " GROUP BY driverId, constructorId, season, round HAVING count(*) > 1)").fetchall()[0][0]
    got = rep[(rep.table_name == "race_results") & (rep.stage == "before_dedup")].value
    assert list(got) == [want]
    want_nulls = con.execute("SELECT count(*) FROM race_results WHERE grid IS NULL AND "
                             + required).fetchall()[0][0]
    got_nulls = rep[(rep.table_name == "race_results") & (rep.stage == "after_filter")
                    & (rep.column_name == "grid")].value
    assert list(got_nulls) == [want_nulls]
