"""The topic archive, its replay, and live scores against the stored tables."""

from __future__ import annotations

import os

import pytest

from chartrank.plans import common, legacy, streams
from chartrank.session import new_run_dir
from chartrank.sources.tables import table_path
from chartrank.streaming import archive
from chartrank.streaming.live_scoring import start_live_scoring
from chartrank.streaming.sources import landed_stream
from tests.compare import assert_same

CONTENTS_SQL = """
SELECT date_trunc('hour', "timestamp") AS hour, "partition", count(*) AS messages, min("offset") AS first_offset,
       max("offset") AS last_offset, sum(octet_length(value))::BIGINT AS value_bytes
FROM (SELECT DISTINCT ON ("partition", "offset") * FROM chart_messages) GROUP BY ALL
"""


def test_archive_lists_every_message(spark, odd):
    assert_same(streams.topic_archive_job(spark, odd), CONTENTS_SQL, odd, ["hour", "partition"])


def test_replay_gives_the_history_again(spark, odd):
    run = new_run_dir(spark, "test")
    archive.start_archive(landed_stream(spark, table_path(odd, "chart_messages")), os.path.join(run, "archive"), os.path.join(run, "checkpoint"))
    again = streams.replay_archive(archive.read_archive(spark, os.path.join(run, "archive")), run)
    history = common.history(spark, odd)
    assert again.count() == history.count() > 0
    assert again.exceptAll(history).isEmpty()


def test_refused_documents_are_listed(spark, odd):
    run = new_run_dir(spark, "test")
    models = os.path.join(run, "models")
    streams.scoring_models(legacy.legacy_history_import_job(spark, odd)).write.parquet(models)
    refuse = lambda documents: [(doc_id, "refused") for doc_id, _ in documents]
    start_live_scoring(landed_stream(spark, table_path(odd, "chart_messages")), models, run, os.path.join(run, "checkpoint"), sender=refuse)
    failures = spark.read.parquet(os.path.join(run, "delivery", "batch_id=0", "failures"))
    assert failures.count() == common.history(spark, odd).count()
