"""Driver and car effects against a dense solution."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from support import sf_dir
from pitlane import jobs


def dense(rows, damping=10.0):
    races = defaultdict(list)
    for r in rows:
        if None not in (r.driver_id, r.constructor_id, r.position):
            races[r.season, r.round].append(r)
    entries = [(r.driver_id, (r.constructor_id, r.season), sum(o.position > r.position for o in race) / (len(race) - 1))
               for race in races.values() if len(race) > 1 for r in race]
    drivers, cars = (sorted({e[i] for e in entries}) for i in (0, 1))
    at = {d: i for i, d in enumerate(drivers)} | {c: len(drivers) + i for i, c in enumerate(cars)}
    mean = sum(e[2] for e in entries) / len(entries)
    system, right = np.eye(len(at)) * damping, np.zeros(len(at))
    for d, c, score in entries:
        i, j = at[d], at[c]
        system[[i, i, j, j], [i, j, i, j]] += 1
        right[[i, j]] += score - mean
    effect = np.linalg.solve(system, right)
    own = defaultdict(list)
    for d, c, _ in entries:
        own[d].append(effect[at[c]])
    return {d: (len(own[d]), mean + effect[at[d]], mean + np.mean(own[d])) for d in drivers}


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_ratings_equal_a_dense_solution(spark, sf):
    want = dense(jobs.model(spark, sf_dir(sf)).results.collect())
    got = {r.driver_id: tuple(r)[1:] for r in jobs.driver_versus_car(spark, sf_dir(sf)).collect()}
    assert got.keys() == want.keys()
    assert all(got[d] == pytest.approx(want[d], abs=1e-7) for d in want)
