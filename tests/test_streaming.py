"""Streaming jobs: final results equal the batch statements, across restarts."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from chartrank.operators.decode import accepted_messages, topic_history
from chartrank.operators.eviction import evict_per_record, position_owners
from chartrank.plans import common, models, streams
from tests.sequential import fold_owner, per_record_kept


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def batch_history(spark, sf001):
    return topic_history(common.messages(spark, sf001)).persist()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ingest_equals_batch_history(spark, request, folder):
    tables = request.getfixturevalue(folder)
    expected = topic_history(common.messages(spark, tables))
    got = streams.stream_ingest_job(spark, tables)
    cols = expected.columns
    assert _rows(got, cols) == _rows(expected, cols)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_owner_equals_sequential_fold(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = {(r["playlist_id"], r["position"]): (r["title"], r["since_seq"]) for r in streams.stream_position_owner_job(spark, tables).collect()}
    pdf = topic_history(common.messages(spark, tables)).toPandas()
    expected = {}
    for key, g in pdf.groupby(["playlist_id", "position"], dropna=False):
        rows = sorted((int(s), t, None if pd.isna(o) else o) for s, t, o in zip(g["seq"], g["title"], g["observed_at"]))
        state = fold_owner(rows)
        if state:
            expected[key] = (state[0], state[2])
    assert got == expected


def test_owner_merge_equals_stream_owner(spark, sf001):
    merged = streams.position_owner_merge_job(spark, sf001)
    full = streams.stream_position_owner_job(spark, sf001)
    cols = ["playlist_id", "position", "title", "since", "since_seq"]
    assert _rows(merged, cols) == _rows(full, cols)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_current_chart_is_latest_seq(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = streams.stream_current_chart_job(spark, tables)
    latest = topic_history(common.messages(spark, tables)).groupBy("playlist_id", "position").agg(F.max("seq").alias("seq"))
    assert _rows(got, ["playlist_id", "position", "seq"]) == _rows(latest, ["playlist_id", "position", "seq"])


def test_dual_sink_follows_per_record_eviction(spark, sf001, batch_history):
    got = {r["doc_id"]: r["in_history"] for r in streams.stream_dual_sink_job(spark, sf001).collect()}
    pdf = batch_history.toPandas()
    kept = set()
    for _, g in pdf.groupby(["playlist_id", "position"], dropna=False):
        rows = [(int(s), t, None if pd.isna(o) else o, p) for s, t, o, p in zip(g["seq"], g["title"], g["observed_at"], g["playlist_id"])]
        kept |= {(r[3], r[0]) for r in per_record_kept(rows)}
    acc = accepted_messages(common.messages(spark, sf001)).select("partition", "offset", "playlist_id").toPandas()
    expected = {f"{p}-{o}": (pid, o) in kept for p, o, pid in zip(acc["partition"], acc["offset"], acc["playlist_id"])}
    assert got == expected


def test_retrain_uses_per_record_history(spark, sf001, batch_history):
    keys = ["playlist_id", "position"]
    owners = position_owners(batch_history, keys, time="observed_at")
    expected = models.rank_prediction(evict_per_record(batch_history, owners, keys))
    got = streams.retrain_from_history_job(spark, sf001)
    assert _rows(got, ["playlist_id", "title", "position", "n"]) == _rows(expected, ["playlist_id", "title", "position", "n"])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_dedupe_keeps_lowest_offset_per_body(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = streams.stream_dedupe_messages_job(spark, tables).toPandas()
    raw = pd.read_parquet(os.path.join(tables, "chart_messages.parquet"))
    raw["k"] = raw["key"].map(lambda b: None if b is None else bytes(b).decode())
    raw["v"] = raw["value"].map(lambda b: bytes(b).decode())
    best = raw.sort_values("offset").drop_duplicates(["k", "v"])
    assert sorted(zip(got["partition"], got["offset"])) == sorted(zip(best["partition"], best["offset"]))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_hourly_activity_counts(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    got = {(r["playlist_id"], r["hour"]): (r["messages"], r["accepted"], r["titles"]) for r in streams.stream_hourly_activity_job(spark, sf001).collect()}
    msgs = common.messages(spark, sf001).dropDuplicates(["partition", "offset"])
    acc = accepted_messages(common.messages(spark, sf001), "timestamp")
    m = msgs.groupBy(F.col("key").cast("string").alias("playlist_id"), F.date_trunc("hour", "timestamp").alias("hour")).count().collect()
    a = acc.groupBy("playlist_id", F.date_trunc("hour", "timestamp").alias("hour")).agg(F.count("*").alias("n"), F.count_distinct("title").alias("t")).collect()
    amap = {(r[0], r[1]): (r[2], r[3]) for r in a}
    expected = {(r[0], r[1]): (r[2], *amap.get((r[0], r[1]), (0, 0))) for r in m}
    assert got == expected


def test_heavy_hitters_bounds(spark, sf001, batch_history):
    got = {r["title"]: r["est_count"] for r in streams.approx_top_titles_stream_job(spark, sf001).collect()}
    true = Counter(r["title"] for r in batch_history.select("title").collect())
    n = sum(true.values())
    for title, c in true.items():
        if c >= 0.001 * n:
            assert title in got
    for title, est in got.items():
        assert true[title] >= 0.0005 * n
        assert true[title] <= est <= true[title] + 0.0005 * n


def test_relay_drops_version_only(spark, sf001):
    got = {(r["partition"], r["offset"]): json.loads(r["forwarded"]) for r in streams.relay_forward_job(spark, sf001).collect()}
    raw = pd.read_parquet(os.path.join(sf001, "chart_messages.parquet")).drop_duplicates(["partition", "offset"])
    expected = {}
    for p, o, v in zip(raw["partition"], raw["offset"], raw["value"]):
        try:
            obj = json.loads(bytes(v).decode())
        except ValueError:
            continue
        if isinstance(obj, dict):
            obj.pop("@version", None)
            expected[(int(p), int(o))] = obj
    assert got.keys() == expected.keys()
    for k, obj in expected.items():
        assert _same_json(got[k], obj), (k, got[k], obj)


def _same_json(a, b):
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_same_json(a[k], b[k]) for k in a)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= 1e-9 * max(1.0, abs(float(b)))
    return a == b


def test_owner_merge_reads_each_day_alone(spark, odd, monkeypatch):
    """A day's fold scans the stored rows of that day, not the whole history."""
    plans = []
    monkeypatch.setattr(streams, "apply_day", lambda table, rows, version: plans.append(rows._jdf.queryExecution().executedPlan().toString()))
    table = streams.VersionedTable(spark, "unused", streams.OWNER_KEYS)
    monkeypatch.setattr(table, "read", lambda: None)
    streams.position_owner_merge(spark, streams._messages(spark, odd), table)
    assert len(plans) > 2 and all("PartitionFilters: [isnotnull(day" in p and "InMemory" not in p.replace("InMemoryFileIndex", "") for p in plans)
