"""Title chances against all possible ends of a season."""

from __future__ import annotations

from collections import defaultdict
from itertools import product

import pytest

from support import sf_dir
from pitlane import jobs

CURRENT = {"ana": 60.0, "bo": 55.0, "cy": 55.0, "di": 20.0, "ed": 0.0}
HELD = {1: {"ana": 25.0, "bo": 18.0, "cy": 18.0}, 2: {"bo": 25.0, "cy": 25.0, "ed": 0.0}, 4: {"di": 25.0, "ana": 12.5}}


def every_end(current, held, remaining):
    chance = defaultdict(float)
    for races in product(held.values(), repeat=remaining if held else 0):
        total = {d: p + sum(r.get(d, 0) for r in races) for d, p in current.items()}
        first = [d for d in total if total[d] == max(total.values())]
        for d in first:
            chance[d] += 1 / len(first) / len(held) ** (remaining if held else 0)
    return chance


def test_chances_of_a_running_season_sum_to_one(spark):
    rows = jobs.title_odds(spark, sf_dir("sf0.01")).collect()
    assert sum(r.title_chance for r in rows) == pytest.approx(1)
    known = jobs.LandingTables(spark, sf_dir("sf0.01")).read("race_results").where("season = 2025 and batch_id <= '2025-06'")
    assert {r.driver_id for r in rows} <= {r.driverId for r in known.select("driverId").distinct().collect()} | {
        r.driverId for r in jobs.LandingTables(spark, sf_dir("sf0.01")).read("sprint_results").select("driverId").distinct().collect()}


def shuffled_rows(node) -> list[int]:
    """Rows that each shuffle of an executed plan wrote."""
    kind = node.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return shuffled_rows(node.executedPlan())
    below = [node.plan()] if kind.endswith("QueryStageExec") else [node.children().apply(i) for i in range(node.children().size())]
    own = [node.metrics().apply("shuffleRecordsWritten").value()] if kind == "ShuffleExchangeExec" else []
    return own + [n for child in below for n in shuffled_rows(child)]
