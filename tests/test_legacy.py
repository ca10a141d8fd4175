"""Legacy history jobs against a plain-Python reading of the same lines."""

from __future__ import annotations

import datetime as dt
import os
import re

import pandas as pd
import pytest

from chartrank.plans import legacy
from tests.sequential import LEGACY_HEADER, csv_cells, one_pass_kept, per_record_kept


def _lines(tables):
    df = pd.read_parquet(os.path.join(tables, "history_lines.parquet"))
    return df.drop_duplicates(["file_name", "line_no"]).sort_values(["file_name", "line_no"])


def _playlist(file_name):
    m = re.search(r"history/([^/]*)", file_name)
    return m.group(1) if m else ""


def _time(text):
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})", text or "")
    if not m:
        return None
    try:
        return dt.datetime(*map(int, m.groups()))
    except ValueError:
        return None


def _int(text):
    return int(text) if text is not None and re.fullmatch(r"-?[0-9]+", text) else None


def _text_rows(tables):
    out, counters = [], {}
    for r in _lines(tables).itertuples():
        if r.line == "":
            continue
        pid = _playlist(r.file_name)
        counters[pid] = counters.get(pid, 0) + 1
        cells = (csv_cells(r.line) + [None] * 8)[:8]
        out.append((pid, counters[pid], *cells))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_text_scan(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = sorted(tuple(r) for r in legacy.history_text_scan_job(spark, tables).collect())
    assert got == sorted(_text_rows(tables))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_typed_import(spark, request, folder):
    tables = request.getfixturevalue(folder)
    expected, counters = [], {}
    for r in _lines(tables).itertuples():
        if r.line in ("", LEGACY_HEADER):
            continue
        pid = _playlist(r.file_name)
        counters[pid] = counters.get(pid, 0) + 1
        c = (csv_cells(r.line) + [None] * 8)[:8]
        pos = _int(c[7])
        expected.append((
            pid, counters[pid], _int(c[0]), _time(c[1]), c[2] or None, c[3] or None,
            _int(c[4]), _int(c[5]), _int(c[6]), pos if pos is not None and -2**31 <= pos < 2**31 else None,
        ))
    got = sorted(tuple(r) for r in legacy.legacy_history_import_job(spark, tables).collect())
    assert got == sorted(expected, key=lambda x: (x[0], x[1]))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_line_rejects(spark, request, folder):
    tables = request.getfixturevalue(folder)
    expected = []
    for r in _lines(tables).itertuples():
        c = csv_cells(r.line) if r.line else []
        if r.line == "":
            reason = "empty"
        elif r.line == LEGACY_HEADER:
            reason = "header"
        elif len(c) != 8:
            reason = "cells"
        elif _int(c[0]) is None:
            reason = "bad_id"
        elif _time(c[1]) is None:
            reason = "bad_time"
        elif _int(c[6]) is None or _int(c[7]) is None or (c[4] != "" and _int(c[4]) is None) or (c[5] != "" and _int(c[5]) is None):
            reason = "bad_number"
        else:
            continue
        expected.append((r.file_name, r.line_no, reason))
    got = sorted(tuple(r) for r in legacy.legacy_line_rejects_job(spark, tables).collect())
    assert got == sorted(expected)


def _groups(tables):
    groups = {}
    for pid, seq, _id, date_time, title, *_rest, position in _text_rows(tables):
        groups.setdefault((pid, position), []).append((seq, title, _time(date_time), date_time))
    return groups


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_owner_and_evictions(spark, request, folder):
    tables = request.getfixturevalue(folder)
    groups = _groups(tables)
    exp_one, exp_rec = set(), set()
    for (pid, pos), rows in groups.items():
        exp_one |= {(pid, r[0]) for r in one_pass_kept(rows)}
        exp_rec |= {(pid, r[0]) for r in per_record_kept(rows)}
    assert {(r["playlist_id"], r["seq"]) for r in legacy.evict_displaced_job(spark, tables).collect()} == exp_one
    assert {(r["playlist_id"], r["seq"]) for r in legacy.current_tenure_job(spark, tables).collect()} == exp_rec
    owners = {(r["playlist_id"], r["position"]): (r["title"], r["since_seq"]) for r in legacy.position_owner_job(spark, tables).collect()}
    from tests.sequential import fold_owner

    expected = {}
    for key, rows in groups.items():
        state = fold_owner(sorted((s, t, tm) for s, t, tm, _ in rows))
        if state:
            expected[key] = (state[0], state[2])
    assert owners == expected
