"""Snapshot events from stored responses against a plain-Python reading."""

from __future__ import annotations

import os
import re

import pandas as pd
import pytest

from chartrank.plans import responses


def _digits(x):
    return int(x) if isinstance(x, str) and re.fullmatch(r"[0-9]+", x) else None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_snapshot_events_and_rejects(spark, request, folder):
    tables = request.getfixturevalue(folder)
    pr = pd.read_parquet(os.path.join(tables, "playlist_responses.parquet")).drop_duplicates(["playlist_id", "polled_at"])
    vr = pd.read_parquet(os.path.join(tables, "video_responses.parquet")).drop_duplicates(["video_id", "polled_at", "fetched_at"])
    earliest = {}
    for r in vr.sort_values("fetched_at").itertuples():
        earliest.setdefault((r.video_id, r.polled_at), r)
    events, rejects = set(), set()
    for r in pr.itertuples():
        for i, item in enumerate(list(r.items)[:100], start=1):
            snip = item["snippet"] if item is not None else None
            vid = snip["resourceId"]["videoId"] if snip is not None and snip["resourceId"] is not None else None
            f = earliest.get((vid, r.polled_at)) if vid is not None else None
            if snip is None or vid is None:
                reason = "no_snippet"
            elif f is None:
                reason = "no_response"
            elif len(f.items) == 0:
                reason = "removed_video"
            elif _digits(f.items[0]["statistics"]["viewCount"]) is None:
                reason = "no_streams"
            else:
                vt = f.items[0]["snippet"]["title"]
                artist = vt.split(" - ", 1)[0] if vt is not None else None
                st = f.items[0]["statistics"]
                seq = int(pd.Timestamp(r.polled_at).value // 1000) * 1000 + i
                events.add((r.playlist_id, seq, snip["title"], artist, _digits(st["likeCount"]), _digits(st["commentCount"]), _digits(st["viewCount"]), i))
                continue
            rejects.add((r.playlist_id, i, vid, reason))
    p = spark.read.parquet(os.path.join(tables, "playlist_responses.parquet"))
    v = spark.read.parquet(os.path.join(tables, "video_responses.parquet"))
    got = {(e["playlist_id"], e["seq"], e["title"], e["artist"], e["likes"], e["comments"], e["streams"], e["position"])
           for e in responses.poll_snapshot_events(p, v).collect()}
    assert got == events
    got_rej = {(e["playlist_id"], e["position"], e["video_id"], e["reason"]) for e in responses.unavailable_items(p, v).collect()}
    assert got_rej == rejects
