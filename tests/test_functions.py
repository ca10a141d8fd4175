"""Golden cases for the column expressions and the message decoder."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chartrank.functions.columns import artist_from_title, comma_to_dash, parse_event_time, split_csv_line
from chartrank.operators.decode import decode_messages
from chartrank.plans.models import title_index


def _one(spark, expr, value, ddl="v STRING"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("x")).first()["x"]


@pytest.mark.parametrize("title,artist", [("A - B - C", "A"), ("Solo", "Solo"), ("A-B", "A-B")])
def test_artist_from_title(spark, title, artist):
    assert _one(spark, artist_from_title, title) == artist


def test_comma_to_dash(spark):
    assert _one(spark, comma_to_dash, "A, B,C") == "A- B-C"


@pytest.mark.parametrize(
    "text,expected",
    [
        ("DateTime", None),
        ("2023-02-30 00:00:00", None),
        ("2023-6-1 1:2:3", dt.datetime(2023, 6, 1, 1, 2, 3)),
        ("2025-09-03 07:05:01", dt.datetime(2025, 9, 3, 7, 5, 1)),
        ("now", None),
        ("", None),
    ],
)
def test_parse_event_time(spark, text, expected):
    assert _one(spark, parse_event_time, text) == expected


def test_split_csv_line(spark):
    cells = _one(spark, split_csv_line, '1686000000123,2023-6-1 1:2:3,"X - ""Y"" z",,"a,b",')
    assert cells == ["1686000000123", "2023-6-1 1:2:3", 'X - "Y" z', "", "a,b", ""]


def _decode(spark, bodies, key="PLx"):
    rows = [(key.encode() if key else None, b.encode(), "t", 0, i, dt.datetime(2025, 9, 1), 0) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT")
    return decode_messages(df).orderBy("offset").collect()


def test_counters_as_strings_or_numbers(spark):
    a, b = _decode(spark, [
        '{"id": 1, "dateTime": "2025-09-01 00:00:00", "title": "T", "artist": "A", "likes": "7", "comments": null, "streams": "12", "position": 3}',
        '{"id": "1", "dateTime": "2025-09-01 00:00:00", "title": "T", "artist": "A", "likes": 7.5, "comments": 4, "streams": 12, "position": 3, "@version": "1"}',
    ])
    assert (a["reason"], a["streams"], a["likes"], a["comments"], a["id"]) == (None, 12, 7, None, 1)
    assert (b["reason"], b["streams"], b["likes"], b["comments"], b["id"]) == (None, 12, None, 4, None)


def test_reject_reasons(spark):
    ok = '"dateTime": "2025-09-01 00:00:00", "artist": "A", "streams": "5"'
    rows = _decode(spark, [
        "{bad",
        '["not", "an", "object"]',
        "{" + ok + ', "position": 1}',
        '{"title": null, ' + ok + ', "position": 1}',
        '{"title": "T", "dateTime": "x", "streams": "", "position": 1}',
        '{"title": "T", ' + ok + ', "position": "1"}',
        '{"title": "T", ' + ok + ', "position": 1.0}',
    ])
    assert [r["reason"] for r in rows] == ["bad_json", "bad_json", "no_title", "no_title", "bad_streams", "bad_position", "bad_position"]
    assert [r["reason"] for r in _decode(spark, ['{"title": "T", ' + ok + ', "position": 1}'], key=None)] == ["no_key"]


def test_thirteen_digit_ids_and_commas(spark):
    (r,) = _decode(spark, ['{"id": 1704067201234, "dateTime": "2024-01-01 00:00:00", "title": "Ana, Bo - Tide", "artist": "Ana, Bo", "likes": "120", "comments": "7", "streams": "3000000000", "position": 1}'])
    assert (r["id"], r["title"], r["artist"], r["streams"]) == (1704067201234, "Ana- Bo - Tide", "Ana- Bo", 3_000_000_000)


def test_title_index_ties_in_code_point_order(spark):
    h = spark.createDataFrame([(t,) for t in ["b", "a", "c", "c", "B"]], "title STRING")
    got = {r["title"]: r["title_index"] for r in title_index(h).collect()}
    assert got == {"c": 0.0, "B": 1.0, "a": 2.0, "b": 3.0}
