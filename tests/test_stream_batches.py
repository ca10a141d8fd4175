"""Streams over several micro-batches with late and repeated rows, on plain and URI paths.

The messages and lines are made up for the tests.
"""

from __future__ import annotations

import csv
import json
import os
import random
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from chartrank.functions.columns import digits_to_long, split_csv_line
from chartrank.operators.decode import decode_messages
from chartrank.operators.versioned import VersionedTable
from chartrank.plans.charts import number_one_runs
from chartrank.plans.models import feature_vectors
from chartrank.schemas import MESSAGE_DDL
from chartrank.streaming import activity, dedupe, dual_sink
from chartrank.streaming.sources import landed_stream

KEYS = ["playlist_id", "position"]


def message(offset: int, title: str, second: int, position: int = 1, body: str | None = None) -> tuple:
    at = f"2025-09-10 10:{second // 60:02d}:{second % 60:02d}"
    value = body or json.dumps({"id": 1, "dateTime": at, "title": title, "artist": title, "streams": "5", "position": position})
    return (b"PL1", value.encode(), "chart-snapshots", 0, offset, datetime(2025, 9, 10, tzinfo=timezone.utc), 0)


@pytest.fixture(params=["", "file://"], ids=["plain", "uri"])
def landed(spark, request):
    """Random messages in three files, out of order and with copies; and a fresh folder for outputs."""
    rng = random.Random(7)
    rows = [message(i, rng.choice("ABC"), rng.randrange(300), rng.choice([1, 2])) for i in range(60)]
    parts = [[] for _ in range(3)]
    for row in rows:
        for part in rng.sample(parts, rng.choice([1, 1, 2])):
            part.append(row)
    folder, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for i, part in enumerate(parts):
        spark.createDataFrame(part, MESSAGE_DDL).coalesce(1).write.parquet(os.path.join(folder, str(i)))
    return spark.createDataFrame(rows, MESSAGE_DDL), landed_stream(spark, request.param + os.path.join(folder, "*"), 1), request.param + out


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_split_csv_line_like_python(spark):
    lines = [",a,b", "", ",", '"x"y,z', '"a,""b""",c', "a,,", '"' + "q,\"\"" * 25_000 + '",end', "a\nb,c", '""', '"",x', 'a"b,c']
    got = spark.createDataFrame([(line,) for line in lines], "line string").select(split_csv_line(F.col("line"))).collect()
    assert [r[0] for r in got] == [(next(csv.reader([line])) or [""]) if "\n" not in line else ["a\nb", "c"] for line in lines]


def test_only_one_whole_object_is_a_message(spark):
    good = message(0, "A", 1)[1].decode()
    bodies = [good, f" {good} ", good + good, good + " junk", f"{good},{good}", f"{good}]", f"[{good}]", "5", ""]
    rows = [message(i, "A", 1, body=b) for i, b in enumerate(bodies)]
    rows[-1] = rows[-1][:1] + (b"",) + rows[-1][2:]
    got = decode_messages(spark.createDataFrame(rows, MESSAGE_DDL)).orderBy("offset").select("reason").collect()
    assert [r[0] for r in got] == [None, None] + ["bad_json"] * 7


def test_digits_end_with_the_text(spark):
    row = spark.range(1).select(*[digits_to_long(F.lit(t)).alias(n) for n, t in (("a", "5"), ("b", "5\n"), ("c", " 5"))]).first()
    assert tuple(row) == (5, None, None)


def test_polls_are_cut_before_number_ones_are_chosen(spark):
    at = lambda s: datetime(2025, 9, 10, 10, 0, s)
    rows = [("PL", 0, at(0), "X", 2), ("PL", 1, at(2), "A", 1), ("PL", 2, at(5), "Y", 3), ("PL", 3, at(8), "A", 1)]
    history = spark.createDataFrame(rows, "playlist_id string, seq long, observed_at timestamp, title string, position int")
    run = number_one_runs(history).collect()
    assert [(r["run_start"], r["polls"]) for r in run] == [(at(0), 1)]


def test_feature_vectors_hold_both_features(spark):
    rows = [("PL", i, datetime(2025, 9, 10), t, t, None, None, s, p) for i, (t, s, p) in enumerate([("A", 0, 1), ("A", 7, None), ("B", 9, 2)])]
    history = spark.createDataFrame(
        rows, "playlist_id string, seq long, observed_at timestamp, title string, artist string, likes long, comments long, streams long, position int")
    got = {r["seq"]: r["features"].toArray().tolist() for r in feature_vectors(history).collect()}
    assert got == {0: [0.0, 0.0], 2: [1.0, 9.0]}


def test_dual_sink_lists_documents_that_were_not_indexed(spark):
    folder, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    spark.createDataFrame([message(i, "A", i) for i in range(4)], MESSAGE_DDL).write.parquet(os.path.join(folder, "0"))

    def sender(documents):
        return [(doc_id, "refused") for doc_id, lines in documents if '"0-2"' in lines]

    dual_sink.start_dual_sink(landed_stream(spark, os.path.join(folder, "*"), 10), out, os.path.join(out, "checkpoint"), sender=sender)
    failures = spark.read.parquet(os.path.join(out, "delivery", "batch_id=0", "failures"))
    assert [tuple(r) for r in failures.collect()] == [("0-2", "refused")]


def test_hours_are_whole_when_files_come_out_of_order(spark):
    folder, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    first = datetime(2025, 9, 10, tzinfo=timezone.utc)
    rows = []
    for i in range(80):  # two messages an hour; every tenth arrives five hours late
        at = first + timedelta(hours=i // 2)
        body = {"id": 1, "dateTime": f"{at:%Y-%m-%d %H:%M:%S}", "title": "AB"[i % 2], "artist": "x", "streams": "5", "position": 1}
        rows.append((b"PL1", json.dumps(body).encode(), "chart-snapshots", 0, i, at + timedelta(hours=5 * (i % 10 == 0)), 0))
    for n, part in enumerate((rows[60:], rows[:20], rows[30:60] + rows[:5], rows[20:31])):  # newest first, with copies
        spark.createDataFrame(part, MESSAGE_DDL).coalesce(1).write.parquet(os.path.join(folder, str(n)))
    stream = landed_stream(spark, os.path.join(folder, "*"), 1)
    path = lambda *names: os.path.join(out, *names)
    messages = decode_messages(spark.createDataFrame(rows, MESSAGE_DDL))

    activity.start_hourly_activity(stream, path("log"), path("hours"), path("c1"))
    want = messages.groupBy(F.date_trunc("hour", "timestamp").alias("hour")).agg(F.count("*").alias("n"), F.count_distinct("title").alias("t"))
    got = activity.read_hours(spark, path("hours"), activity.HOURLY_DDL)
    assert rows_of(got, "hour", "messages", "titles") == rows_of(want, "hour", "n", "t")
    assert rows_of(got, "accepted") == rows_of(got, "messages")

    activity.start_event_time_windows(stream, path("event_log"), path("event_hours"), path("c2"))
    want = messages.where("offset % 10 > 0").groupBy(F.date_trunc("hour", "observed_at").alias("hour")).agg(F.count("*").alias("n"))
    assert rows_of(activity.read_hours(spark, path("event_hours"), activity.EVENT_DDL), "window_start", "snapshots") == rows_of(want, "hour", "n")


def test_bodies_written_once_are_not_compared_again(spark, tmp_path):
    row = lambda body, offset: (body * 32, 0, offset, None, None, f"made-up body {body}")
    for batch, rows in enumerate([[row("0a", 5), row("0b", 6)], [row("0a", 2), row("0c", 9)]]):
        spark.createDataFrame(rows, "body string, partition int, offset long, timestamp timestamp, key string, value string").write.parquet(
            str(tmp_path / "out" / f"batch_id={batch}"))
    found = dedupe.read_deduped(spark, str(tmp_path / "out"))
    assert sorted(r["offset"] for r in found.collect()) == [2, 6, 9]
    assert "LeftAnti" in found._jdf.queryExecution().optimizedPlan().toString()
