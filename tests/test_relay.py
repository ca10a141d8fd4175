"""Relayed records keep everything but the dropped field.  The records are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from chartrank.operators.decode import decode_messages
from chartrank.schemas import MESSAGE_DDL
from chartrank.streaming.relay import cut_fields, forwarded

LONG = "12345678901234567890123456789012345678901234567890"
RECORDS = {
    f'{{"a": {LONG}, "b": 1.10}}': f'{{"a": {LONG}, "b": 1.10}}',
    f'{{"a": {LONG}, "@version": "1", "b": 1.10}}': f'{{"a": {LONG},"b": 1.10}}',
    '{"a": 1, "a": 2}': '{"a": 1,"a": 2}',
    ' { "@version" : {"x": [1, "}"]} , "k" : {"@version": 2} } ': '{"k" : {"@version": 2}}',
    '{"\\u0040version": 1, "t": "\\u00e9, \\"@version\\": 3"}': '{"t": "\\u00e9, \\"@version\\": 3"}',
    '{"@version": null}': "{}",
    "{}": "{}",
    '{"a": 1': None, '{"a": 1} x': None, "[1]": None, "5": None, "": None, '{"@version": NaN}': None,
}


@pytest.mark.parametrize("text, want", RECORDS.items())
def test_cut_fields(text, want):
    got = cut_fields(text, ["@version"])
    assert (got and got.replace(" ", "")) == (want and want.replace(" ", ""))


def test_records_pass_unchanged(spark):
    at = datetime(2025, 9, 10, tzinfo=timezone.utc)
    rows = [(b"PL", text.encode(), "chart-snapshots", 0, i, at, 0) for i, text in enumerate(RECORDS)]
    got = {r["offset"]: r["forwarded"] for r in forwarded(spark.createDataFrame(rows, MESSAGE_DDL)).collect()}
    assert [got[i] and got[i].replace(" ", "") for i in range(len(rows))] == [w and w.replace(" ", "") for w in RECORDS.values()]


def test_a_message_that_repeats_a_key_is_rejected(spark):
    at = datetime(2025, 9, 10, tzinfo=timezone.utc)
    body = b'{"id": 1, "title": "A", "title": "B", "streams": 1, "position": 1}'
    decoded = decode_messages(spark.createDataFrame([(b"PL", body, "chart-snapshots", 0, 1, at, 0)], MESSAGE_DDL))
    assert decoded.first()["reason"] == "bad_json"
