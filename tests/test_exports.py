"""Exports: lossless round trips, legacy layout, documents and published messages."""

from __future__ import annotations

import csv
import io
import json
import os

import pytest
from pyspark.sql import functions as F

from chartrank.operators.decode import topic_history
from chartrank.plans import common, models, responses
from chartrank.schemas import HISTORY_COLUMNS
from chartrank.sources import search_index


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_bulk_lines_keep_a_document_on_one_line(spark):
    # Made-up document with line breaks between its tokens.
    docs = spark.createDataFrame([("0-1", '{"a":\r\n "x\\ny"\n}')], "doc_id string, document string")
    action, document = search_index.bulk_lines(docs, "events").first()["value"].split("\n")
    assert json.loads(action) == {"index": {"_index": "events", "_id": "0-1"}}
    assert json.loads(document) == {"a": "x\ny"}


def test_published_messages_decode_back(spark, sf001):
    """Decoding a published message gives the event back, commas turned to dashes."""
    p, v = common.table(spark, sf001, "playlist_responses"), common.table(spark, sf001, "video_responses")
    events = responses.poll_snapshot_events(p, v)
    msgs = responses.snapshot_message(events)
    envelope = msgs.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), F.col("seq").alias("offset"), F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    back = topic_history(envelope)
    cleaned = events.withColumn("title", F.translate("title", ",", "-")).withColumn("artist", F.translate("artist", ",", "-"))
    assert _rows(back, HISTORY_COLUMNS) == _rows(cleaned, HISTORY_COLUMNS)
