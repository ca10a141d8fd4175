"""Sketch-based estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from chartrank.functions.columns import utc_day
from chartrank.plans import charts, common


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_titles_by_region_day(spark, request, folder):
    tables = request.getfixturevalue(folder)
    h = charts.with_region(common.history(spark, tables), common.table(spark, tables, "playlists")).where("observed_at IS NOT NULL")
    exact = {(r[0], r[1]): r[2] for r in h.groupBy("region", utc_day(F.col("observed_at"))).agg(F.count_distinct("title")).collect()}
    got = {(r[0], r[1]): r[2] for r in charts.approx_distinct_titles_by_region_day_job(spark, tables).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_streams_quantiles_by_position(spark, request, folder):
    tables = request.getfixturevalue(folder)
    h = common.history(spark, tables).where("position IS NOT NULL").select("position", "streams").toPandas()
    got = {r["position"]: r for r in charts.approx_streams_quantiles_by_position_job(spark, tables).collect()}
    for pos, g in h.groupby("position"):
        values = sorted(g["streams"].tolist())
        n = len(values)
        r = got[pos]
        assert r["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            if n <= 100:
                assert r[col] == values[target - 1]
            else:
                ranks = [i + 1 for i, x in enumerate(values) if x == r[col]]
                assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
