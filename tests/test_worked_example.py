"""Standings on a small hand-built season, including the odd rows that
matter: a repeated row, a NULL round, a NULL position, an unknown driver,
a superseded sprint and a tie on points."""

from __future__ import annotations

import datetime as dt

from pitlane.plans import gold, silver, standings
from pitlane.sources import schemas

D = dt.date


def _results(spark, rows, schema):
    full = []
    for r in rows:
        rnd, drv, con, date, pos, pts = r
        full.append((con, date, drv, 1, 10, 7, float(pts) if pts is not None else None,
                     pos, str(pos) if pos else "R", "Test Grand Prix", rnd, 2024,
                     "Finished", "u", "2025-01"))
    return spark.createDataFrame(full, schemas.with_batch(schema))


def test_driver_and_constructor_standings(spark):
    results = _results(spark, [
        (1, "a", "red", D(2024, 3, 3), 1, 25),
        (1, "a", "red", D(2024, 3, 3), 1, 25),      # repeated row
        (1, "b", "red", D(2024, 3, 3), 2, 18),
        (1, "c", "blue", D(2024, 3, 3), 3, 15),
        (1, "d", "blue", D(2024, 3, 3), None, 0),   # not classified
        (None, "d", "blue", D(2024, 3, 10), 1, 25),  # NULL round: dropped
        (2, "x", "blue", D(2024, 3, 10), 4, 12),    # unknown driver
        (2, "c", "blue", D(2024, 3, 10), 5, 10),
    ], schemas.RESULTS)
    sprints = _results(spark, [
        (1, "b", "red", D(2024, 3, 1), 1, 8),       # superseded by a later date
        (1, "b", "red", D(2024, 3, 2), 2, 7),
    ], schemas.SPRINTS)
    drivers = spark.createDataFrame(
        [(d, (d.upper(), "test"), D(1990, 1, 1), "dutch", "u", "2025-01")
         for d in "abcd"], schemas.with_batch(schemas.DRIVERS))
    constructors = spark.createDataFrame(
        [(c, c.title(), "british", "u", "2025-01") for c in ("red", "blue")],
        schemas.with_batch(schemas.CONSTRUCTORS))
    lookup = gold.nationality_region_lookup(spark.createDataFrame(
        [("Dutch", "Europe"), ("British", "Europe")], schemas.NATIONALITY_REGIONS))

    fact = gold.fact_session_result(silver.silver_results(results),
                                    silver.silver_sprints(sprints))
    d = standings.driver_standings(fact, gold.dim_drivers(silver.silver_drivers(drivers), lookup))
    got = {r.driver_id: (r.standing, r.race_starts, r.total_points, r.number_of_wins,
                         r.number_of_podiums) for r in d.collect()}
    assert got == {"a": (1, 1, 25.0, 1, 1), "b": (2, 2, 25.0, 0, 2),
                   "c": (2, 2, 25.0, 0, 1), "d": (4, 1, 0.0, 0, 0)}

    c = standings.constructor_standings(
        fact, gold.dim_constructors(silver.silver_constructors(constructors), lookup))
    got = {r.constructor_id: (r.standing, r.race_starts, r.total_points,
                              r.number_of_wins, r.number_of_podiums) for r in c.collect()}
    assert got == {"red": (1, 3, 50.0, 1, 3), "blue": (2, 4, 37.0, 0, 1)}
