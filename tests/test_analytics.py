"""Analytics against straightforward pandas versions over the same cleaned
rows (which the reference SQL tests pin down), on the small and odd tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from support import sf_dir
from pitlane import jobs

SETS = ["sf0.001", "odd"]


def _pdf(df):
    return df.toPandas()


def _races(spark, sf):
    fact = _pdf(jobs.fact_session_result(spark, sf_dir(sf)))
    return fact[fact.session_type == "RACE"]


def _same(got: dict, want: dict, tol=1e-9):
    assert got.keys() == want.keys()
    for k in want:
        a, b = got[k], want[k]
        for x, y in zip(a, b):
            if isinstance(y, float) and not (y is None or (isinstance(x, float) and math.isnan(x))):
                assert x == pytest.approx(y, abs=tol), (k, a, b)
            else:
                assert x == y or (x != x and y != y), (k, a, b)


@pytest.mark.parametrize("sf", SETS)
def test_win_streaks(spark, sf):
    races = _races(spark, sf)
    races = races[races.driver_id.notna()]
    per = (races.assign(won=races.position.eq(1))
                .groupby(["driver_id", "season", "round"], as_index=False)["won"].max()
                .sort_values(["driver_id", "season", "round"]))
    want = {}
    for drv, g in per.groupby("driver_id"):
        best, start, run, run_start = 0, None, 0, None
        for row in g.itertuples():
            if row.won:
                run_start = (row.season, row.round) if run == 0 else run_start
                run += 1
                if run > best:
                    best, start = run, run_start
            else:
                run = 0
        if best:
            want[drv] = (best, start[0], start[1])
    got = {r.driver_id: (r.longest_streak, r.streak_start_season, r.streak_start_round)
           for r in jobs.win_streaks(spark, sf_dir(sf)).collect()}
    assert got == want


@pytest.mark.parametrize("sf", SETS)
def test_teammate_head_to_head(spark, sf):
    races = _races(spark, sf)
    rows = races[races.driver_id.notna() & races.constructor_id.notna()]
    want = {}
    for (season, rnd, con), g in rows.groupby(["season", "round", "constructor_id"]):
        recs = list(g[["driver_id", "position"]].itertuples(index=False))
        for a in recs:
            for b in recs:
                if a.driver_id < b.driver_id:
                    k = (season, con, a.driver_id, b.driver_id)
                    t, aa, bb = want.get(k, (0, 0, 0))
                    pa = None if pd.isna(a.position) else a.position
                    pb = None if pd.isna(b.position) else b.position
                    aa += pa is not None and (pb is None or pb > pa)
                    bb += pb is not None and (pa is None or pa > pb)
                    want[k] = (t + 1, aa, bb)
    got = {(r.season, r.constructor_id, r.driver_a, r.driver_b):
           (r.races_together, r.a_ahead, r.b_ahead)
           for r in jobs.teammate_head_to_head(spark, sf_dir(sf)).collect()}
    assert got == want


@pytest.mark.parametrize("sf", SETS)
def test_top_drivers_and_ties(spark, sf):
    races = _races(spark, sf)
    drivers = _pdf(jobs.dim_drivers(spark, sf_dir(sf)))
    wins = races[races.position.eq(1)].merge(drivers[["driver_id"]], on="driver_id")
    counts = wins.groupby("driver_id").size()
    ranks = counts.rank(method="min", ascending=False)
    want = {d: (int(counts[d]), int(ranks[d])) for d in counts.index if ranks[d] <= 10}
    got = {r.driver_id: (r.wins, r.rank)
           for r in jobs.top_drivers_by_wins(spark, sf_dir(sf)).collect()}
    assert got == want


@pytest.mark.parametrize("sf", SETS)
def test_age_at_first_win(spark, sf):
    races = _races(spark, sf)
    wins = races[races.position.eq(1) & races.date.notna() & races.driver_id.notna()]
    first = wins.sort_values(["date", "season", "round"]).groupby("driver_id").head(1)
    drivers = _pdf(jobs.dim_drivers(spark, sf_dir(sf))).set_index("driver_id")
    want = {}
    for r in first.itertuples():
        born = drivers.date_of_birth.get(r.driver_id) if r.driver_id in drivers.index else None
        age = None
        if born is not None and not pd.isna(born):
            age = r.date.year - born.year - ((r.date.month, r.date.day) < (born.month, born.day))
        want[r.driver_id] = (r.date, r.season, r.round, age)
    got = {x.driver_id: (x.first_win_date, x.first_win_season, x.first_win_round, x.age_years)
           for x in jobs.age_at_first_win(spark, sf_dir(sf)).collect()}
    assert got == want


@pytest.mark.parametrize("sf", SETS)
def test_greatness_score(spark, sf):
    fact = _pdf(jobs.fact_session_result(spark, sf_dir(sf)))
    table = _pdf(jobs.driver_standings(spark, sf_dir(sf)))
    known = set(_pdf(jobs.dim_drivers(spark, sf_dir(sf))).driver_id.dropna())
    races = fact[(fact.session_type == "RACE") & fact.driver_id.isin(known)]
    per = races.groupby("driver_id").agg(n=("season", "size"),
                                         w=("position", lambda s: (s == 1).sum()),
                                         p=("position", lambda s: s.between(1, 3).sum()))
    per = per[per.n >= 10]
    top = table.groupby("season").total_points.transform("max")
    ratio = (table.total_points / top).where(top.ne(0) & top.notna()).fillna(0.0)
    table = table.assign(ratio=ratio)
    want = {}
    for d, r in per.iterrows():
        t = table[table.driver_id == d]
        score = 0.25 * (r.w / r.n + r.p / r.n + (t.standing == 1).sum() / len(t) + t.ratio.mean())
        want[d] = score
    ordered = pd.Series(want).rank(method="min", ascending=False)
    got = {x.driver_id: (x.score, x.greatness_rank)
           for x in jobs.greatness_score(spark, sf_dir(sf)).collect()}
    assert got.keys() == want.keys()
    for d in want:
        assert got[d][0] == pytest.approx(want[d])
        assert got[d][1] == int(ordered[d])


def test_elo_matches_a_plain_loop(spark):
    races = _races(spark, "sf0.001")
    rows = races[races.driver_id.notna() & races.position.notna()]
    rows = rows.groupby(["season", "round", "driver_id"], as_index=False).position.min()
    rating, count, peak = {}, {}, {}
    for _, race in rows.sort_values(["season", "round"]).groupby(["season", "round"], sort=True):
        if len(race) < 2:
            continue
        ids, pos = list(race.driver_id), list(race.position)
        before = {d: rating.get(d, 1500.0) for d in ids}
        for a, pa in zip(ids, pos):
            total = 0.0
            for b, pb in zip(ids, pos):
                if a == b:
                    continue
                exp = 1 / (1 + 10 ** ((before[b] - before[a]) / 400))
                act = 1.0 if pa < pb else 0.5 if pa == pb else 0.0
                total += act - exp
            rating[a] = before[a] + 32 / (len(ids) - 1) * total
            count[a] = count.get(a, 0) + 1
            peak[a] = max(peak.get(a, -np.inf), rating[a])
    got = {r.driver_id: r for r in jobs.elo_driver_rating(spark, sf_dir("sf0.001")).collect()}
    assert got.keys() == rating.keys()
    for d in rating:
        assert got[d].rating == pytest.approx(rating[d])
        assert got[d].races == count[d]
        assert got[d].peak_rating == pytest.approx(peak[d])


def test_sketch_estimates_within_bounds(spark):
    res = _pdf(jobs.silver_results(spark, sf_dir("sf0.01")))
    raw = _pdf(spark.read.parquet(f"{sf_dir('sf0.01')}/race_results.parquet"))
    raw = raw[raw.season.notna()]
    exact = raw.groupby("season").agg(d=("driverId", "nunique"), c=("constructorId", "nunique"))
    for r in jobs.approx_drivers_per_season(spark, sf_dir("sf0.01")).collect():
        for est, true in ((r.drivers, exact.d[r.season]), (r.constructors, exact.c[r.season])):
            if true < 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.05 * true
    del res


def test_quantiles_within_rank_error(spark):
    races = _races(spark, "sf0.01")
    rows = races[races.position.notna() & races.points.notna()]
    rows = rows.assign(decade=rows.season - rows.season % 10)
    got = {r.decade: r for r in jobs.approx_points_quantiles(spark, sf_dir("sf0.01")).collect()}
    for decade, g in rows.groupby("decade"):
        values = np.sort(g.points.astype(float).to_numpy())
        n = len(values)
        assert got[decade].entries == n
        for q, est in ((0.5, got[decade].p50), (0.9, got[decade].p90)):
            assert est in set(values)
            lo = np.searchsorted(values, est, "left")
            hi = np.searchsorted(values, est, "right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_podium_model_beats_chance_on_held_out_seasons(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    scored = jobs.podium_probability_model(spark, sf_dir("sf0.01"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="podium")
    assert auc.evaluate(scored.selectExpr("probability", "cast(podium as double) as podium")) > 0.6


@pytest.mark.parametrize("sf", SETS)
def test_title_decider_matches_a_session_by_session_replay(spark, sf):
    fact = _pdf(jobs.fact_session_result(spark, sf_dir(sf)))
    known = set(_pdf(jobs.dim_drivers(spark, sf_dir(sf))).driver_id.dropna())
    fact = fact.assign(pts=fact.points.astype(float).fillna(0.0),
                       seq=np.where(fact.session_type == "SPRINTS", 0, 1))
    want = {}
    for season, g in fact.groupby("season"):
        sessions = (g.groupby(["round", "seq", "session_type"], as_index=False).pts.max()
                     .sort_values(["round", "seq"]).reset_index(drop=True))
        mine = g[g.driver_id.isin(known)]
        finals = mine.groupby("driver_id").pts.sum()
        wins = mine[mine.position == 1].groupby("driver_id").size()
        champ = min(finals.index, key=lambda d: (-finals[d], -wins.get(d, 0), d), default=None)
        totals = {}
        for i, s in sessions.iterrows():
            rows = mine[(mine["round"] == s["round"]) & (mine.session_type == s.session_type)]
            for d, p in rows.groupby("driver_id").pts.sum().items():
                totals[d] = totals.get(d, 0.0) + p
            available = sessions.pts[i + 1:].sum()
            rival = max([v for d, v in totals.items() if d != champ], default=0.0)
            lead = totals.get(champ, 0.0) - rival
            if lead > available or i == len(sessions) - 1:
                want[season] = (int(s["round"]), s.session_type, champ, lead, available,
                                len(sessions))
                break
    got = {r.season: (r.round, r.session_type, r.champion_id, r.lead_points,
                      r.points_available, r.sessions)
           for r in jobs.title_decider_round(spark, sf_dir(sf)).collect()}
    assert got.keys() == want.keys()
    for season in want:
        g, w = got[season], want[season]
        assert g[:3] == w[:3] and g[5] == w[5], (season, g, w)
        assert g[3] == pytest.approx(w[3]) and g[4] == pytest.approx(w[4])


@pytest.mark.parametrize("sf", SETS)
def test_pole_to_win_conversion(spark, sf):
    races = _races(spark, sf)
    poles = races[races.driver_id.notna() & races.grid.eq(1)]
    names = _pdf(jobs.dim_drivers(spark, sf_dir(sf))).set_index("driver_id").driver_name
    want = {}
    for d, g in poles.groupby("driver_id"):
        wins = int(g.position.eq(1).sum())
        want[d] = (names.get(d), len(g), wins, wins / len(g))
    got = {r.driver_id: (r.driver_name, r.poles, r.wins_from_pole, r.conversion)
           for r in jobs.pole_to_win_conversion(spark, sf_dir(sf)).collect()}
    assert got == want


def test_rolling_form(spark):
    races = _races(spark, "odd")
    rows = races[races.driver_id.notna()].assign(p=lambda x: x.points.astype(float).fillna(0.0))
    per = rows.groupby(["driver_id", "season", "round"], as_index=False).p.sum()
    per = per.sort_values(["driver_id", "season", "round"])
    per["form"] = per.groupby("driver_id").p.transform(lambda s: s.rolling(5, min_periods=1).sum())
    per["n"] = per.groupby("driver_id").p.transform(lambda s: s.rolling(5, min_periods=1).count())
    want = {(r.driver_id, r.season, r.round): (r.form, int(r.n)) for r in per.itertuples()}
    got = {(r.driver_id, r.season, r.round): (r.form_points, r.form_entries)
           for r in jobs.rolling_form(spark, sf_dir("odd")).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == pytest.approx(want[k][0]) and got[k][1] == want[k][1]
