"""Grouped regression on small hand-made groups, including degenerate and large-count fits."""

from __future__ import annotations

import math

import pytest

from chartrank.plans.models import model_table, next_poll_prediction_error, rank_prediction

# (streams, position) pairs in seq order; expected slope, prediction for the first row, r2.
CASES = [
    ("exact line", [(100, 5), (200, 4), (300, 3)], -0.01, 5.0, 1.0),
    ("noisy", [(100, 5), (200, 3), (400, 4), (500, 1)], -0.007, 4.65, 0.56),
    ("constant position", [(100, 2), (200, 2), (300, 2)], 0.0, 2.0, None),
    ("one row", [(100, 7)], 0.0, 7.0, None),
    ("constant streams", [(100, 1), (100, 3)], 0.0, 2.0, 0.0),
    ("large counts", [(3_000_000_000, 3), (3_000_001_000, 2), (3_000_003_000, 1)], -9 / 14000, 2.857142857, 0.964285714),
    ("counts near the largest integer", [(9 * 10**18, 3), (9 * 10**18 + 1000, 2), (9 * 10**18 + 3000, 1)], -9 / 14000, 2.857142857, 0.964285714),
    ("close counts around a power of two", [(2**62 - 1, 3), (2**62, 2), (2**62 + 2, 1)], -9 / 14, 2.857142857, 0.964285714),
    ("large close counts", [(3_000_000_000, 3), (3_000_000_010, 2), (3_000_000_030, 1)], -9 / 140, 2.857142857, 0.964285714),
]


def _history(spark, pairs, title="Song"):
    rows = [("PL", seq, title, "Artist", 1, 1, x, y) for seq, (x, y) in enumerate(pairs, start=1)]
    df = spark.createDataFrame(
        rows, "playlist_id STRING, seq BIGINT, title STRING, artist STRING, likes BIGINT, comments BIGINT, streams BIGINT, position INT"
    )
    return df.selectExpr("*", "CAST(NULL AS BIGINT) AS id", "TIMESTAMP'2025-09-01 00:00:00' AS observed_at")


@pytest.mark.parametrize("name,pairs,slope,prediction,r2", CASES, ids=[c[0] for c in CASES])
def test_fit_cases(spark, name, pairs, slope, prediction, r2):
    h = _history(spark, pairs)
    m = model_table(h).collect()[0]
    assert math.isclose(m["slope"], slope, rel_tol=1e-9, abs_tol=1e-12)
    p = rank_prediction(h).collect()[0]
    assert math.isclose(p["prediction"], prediction, rel_tol=1e-6)
    assert p["datetime"] == "2025-09-01 00:00:00"
    if r2 is None:
        assert p["r2"] is None
    else:
        assert math.isclose(p["r2"], r2, rel_tol=1e-6)


def test_document_of_the_latest_row(spark):
    p = rank_prediction(_history(spark, [(100, 5), (200, 4), (300, 3)]), pick="latest").first()
    assert (p["streams"], p["position"], p["n"]) == (300, 3, 3)
    assert math.isclose(p["prediction"], 3.0, rel_tol=1e-9)


def test_unlabelled_title_has_no_model(spark):
    h = _history(spark, [(100, 1)]).selectExpr("* EXCEPT (position)", "CAST(NULL AS INT) AS position")
    assert model_table(h).count() == 0


def test_held_out_row_is_the_latest(spark):
    h = _history(spark, [(100, 5), (200, 4), (300, 3), (400, 9)])
    r = next_poll_prediction_error(h).collect()[0]
    assert r["n"] == 3 and r["actual"] == 9
    assert math.isclose(r["prediction"], 2.0, rel_tol=1e-9)
    assert math.isclose(r["abs_error"], 7.0, rel_tol=1e-9)


def test_cost_does_not_grow_with_titles(spark):
    """All titles are fitted by one aggregation: no Python UDF, one Exchange for the fit."""
    pairs = [(100 * i, i) for i in range(1, 6)]
    h = _history(spark, pairs, "A").unionByName(_history(spark, pairs, "B"))
    plan = rank_prediction(h)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("HashAggregate") <= 4
