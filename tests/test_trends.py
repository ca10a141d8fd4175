"""Survival, totals, restatements, as-of counts and trend phases against DuckDB statements and exhaustive search."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from chartrank.operators.asof import latest_before
from chartrank.plans import common, trends


def test_as_of_with_one_very_common_key(spark):
    rng = random.Random(1)
    key = lambda: rng.choice(["hot"] * 8 + ["a", "b", None])
    asked = [(i, key(), rng.choice([None, *range(500)])) for i in range(3000)]
    events = [(key(), rng.randrange(500), rng.randrange(9)) for _ in range(300)]
    events += events[:20]
    got = latest_before(
        spark.createDataFrame(asked, "id int, k string, t int"), spark.createDataFrame(events, "k string, at int, v int"), "k", "t", "at", ["v"], "found")
    want = {i: max(((at, v) for k2, at, v in events if k2 == k and at <= t), default=None) if k and t is not None else None for i, k, t in asked}
    rows = got.collect()
    assert len(rows) == len(asked) and {r["id"]: r["found"] and tuple(r["found"]) for r in rows} == want


def squares(x, y):
    return float(((y - np.polyval(np.polyfit(x, y, 1), x)) ** 2).sum())


def test_phases_equal_exhaustive_search():
    rng = np.random.default_rng(3)
    for n in (12, 15, 19, 22):
        for _ in range(6):
            x = np.cumsum(rng.integers(1, 4, n)).astype(float)
            y = np.concatenate((np.linspace(50, 5, n // 2), np.linspace(5, 40, n - n // 2))) + rng.normal(0, rng.choice([0.5, 20]), n)
            variation = ((y - y.mean()) ** 2).sum()
            best = min(
                (sum(squares(x[a:b], y[a:b]) for a, b in zip((0, *cuts), (*cuts, n))) + 0.1 * variation * len(cuts), len(cuts), cuts)
                for k in range(n // 6) for cuts in combinations(range(6, n - 5), k) if all(b - a >= 6 for a, b in zip((0, *cuts), (*cuts, n))))
            assert tuple(a for a, *_ in trends.phases(x, y))[1:] == best[2]


def test_phases_of_odd_series():
    hours = np.arange(40.0)
    assert trends.phases(hours[:1], np.array([7.0])) == [(0, 0, 7.0, 7.0)]
    assert trends.phases(hours, np.full(40, 3.0)) == [(0, 39, 3.0, 3.0)]
    assert len(trends.phases(hours[:11], np.abs(hours[:11] - 5))) == 1
    planted = np.concatenate((hours[:20], 60 - hours[20:]))
    assert [(a, b) for a, b, *_ in trends.phases(hours, planted)] == [(0, 19), (20, 39)]


def test_trend_phases_cover_every_series(spark, sf001):
    history = common.history(spark, sf001)
    found = trends.title_trend_phases(history).toPandas()
    series = history.where("observed_at is not null and position is not null").select("playlist_id", "title").distinct().count()
    assert (found["phase"] == 1).sum() == series and (found["from_hour"] <= found["to_hour"]).all() and found.notna().all(axis=None)


def test_series_are_cut_without_a_call_for_each(spark, sf001):
    plan = trends.title_trend_phases(common.history(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "FlatMapGroups" not in plan
