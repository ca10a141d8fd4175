"""The next-position model: quality on later days, no look at what it predicts, save and load."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from chartrank.plans import common, next_position
from chartrank.schemas import MESSAGE_DDL


def run(messages):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return next_position.next_position_model(messages, os.path.join(root, "out")), os.path.join(root, "out")


def test_beats_the_previous_position_without_seeing_the_own_one(spark, sf001):
    messages = common.messages(spark, sf001)
    predicted, root = run(messages)
    found = json.loads(spark.read.text(os.path.join(root, "errors")).first()[0])
    assert found["rows"] == predicted.count() > 1000
    assert found["model"] <= 0.97 * found["previous"]
    assert predicted.where("prediction is null or previous is null").isEmpty()

    # Another position in each title's last row changes no prediction.
    last = predicted.groupBy("playlist_id", "title").agg(F.max("seq").alias("seq"))
    rows = spark.read.parquet(os.path.join(root, "features"))
    touched = rows.join(last, ["playlist_id", "title", "seq"])
    before = {(r["playlist_id"], r["seq"]): r["prediction"] for r in predicted.collect()}
    after = next_position.predict(touched.withColumn("position", F.lit(1)), os.path.join(root, "model")).collect()
    assert after and all(r["prediction"] == before[r["playlist_id"], r["seq"]] for r in after)


def test_features_come_from_lower_seqs(spark):
    rows = [("PL", 1, "A", 5), ("PL", 3, "A", 9), ("PL", 2, "B", 7), ("PL", 7, "A", 1), ("QL", 9, "A", 2)]
    schema = "playlist_id string, seq long, title string, position int"
    got = {r["seq"]: (r["previous"], r["lag2"], r["usual"]) for r in next_position.position_features(spark.createDataFrame(rows, schema)).collect()}
    assert got == {3: (5, 5.0, 5.0), 7: (9, 5.0, 7.0)}


def test_without_training_rows_the_previous_position_is_carried(spark):
    body = lambda at, position: json.dumps({"id": 1, "dateTime": at, "title": "A", "artist": "A", "streams": "5", "position": position}).encode()
    rows = [(b"PL", body("2025-09-26 10:00:00", p), "chart-snapshots", 0, p, datetime(2025, 9, 26, tzinfo=timezone.utc), 0) for p in (4, 8)]
    predicted, _ = run(spark.createDataFrame(rows, MESSAGE_DDL))
    assert [(r["seq"], r["prediction"]) for r in predicted.collect()] == [(8, 4.0)]
