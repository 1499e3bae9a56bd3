"""Scalar cleaning: title case, name flattening, outcome flags."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitlane.functions.batches import batch_id_to_int, batch_of_path, int_to_batch_id
from pitlane.functions.flags import outcome_flags
from pitlane.functions.text import full_name, title_case


def test_title_case_keeps_spacing(spark):
    rows = spark.createDataFrame(
        [("ABC-de fG",), ("McKAY",), ("  doubled  space",), ("élan ñu",), (None,), ("",)],
        "s string")
    got = [r[0] for r in rows.select(title_case("s")).collect()]
    assert got == ["Abc-de Fg", "Mckay", "  Doubled  Space", "Élan Ñu", None, ""]


def test_full_name_skips_null_parts(spark):
    rows = spark.createDataFrame(
        [(("ana", "McKAY-lee"),), ((None, "Solo"),), ((None, None),), (None,)],
        "name struct<givenName:string,familyName:string>")
    got = [r[0] for r in rows.select(title_case(full_name("name"))).collect()]
    assert got == ["Ana Mckay-lee", "Solo", "", ""]


def test_outcome_flags_null_in_null_out(spark):
    rows = spark.createDataFrame([(1, 25.0), (3, 15.0), (4, 0.0), (None, None)],
                                 "position int, points float")
    got = [tuple(r) for r in outcome_flags(rows).select(
        "is_win", "is_podium", "has_points").collect()]
    assert got == [(True, True, True), (False, True, True), (False, False, False),
                   (None, None, None)]


def test_batch_ids(spark):
    rows = spark.createDataFrame(
        [("landing/2025-03/races-p000.csv",), ("landing/2025-6/x.json",),
         ("landing/tmp/a.json",), ("landing/README.txt",)], "path string")
    got = [r[0] for r in rows.select(batch_of_path("path")).collect()]
    assert got == ["2025-03", None, None, None]
    one = spark.range(1).select(batch_id_to_int(F.lit("2025-09")).alias("i"),
                                int_to_batch_id(F.lit(202509)).alias("s")).first()
    assert (one.i, one.s) == (202509, "2025-09")
