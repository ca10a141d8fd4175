"""Position ownership and both evictions against the sequential rules."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartrank.operators import eviction
from chartrank.operators.eviction import evict_one_pass, evict_per_record, position_owners
from tests.sequential import fold_owner, one_pass_kept, per_record_kept

T0 = dt.datetime(2025, 9, 1)

# Arrivals at one position: (title, second); results list surviving arrivals (1-based).
GOLDEN = [
    ("incumbent stays", [("A", 1), ("A", 2), ("A", 3)], "A", [1, 2, 3], [1, 2, 3]),
    ("takeover", [("A", 1), ("A", 2), ("B", 3)], "B", [3], [3]),
    ("comeback", [("A", 1), ("B", 2), ("A", 3)], "A", [1, 3], [3]),
    ("tie with the takeover time", [("A", 1), ("B", 1)], "A", [1], [1]),
    ("tie with a later owner row", [("A", 1), ("A", 2), ("B", 2)], "B", [3], [3]),
    ("two challengers tie", [("A", 1), ("B", 2), ("C", 2)], "B", [2], [2]),
    ("older challenger", [("A", 5), ("B", 3)], "A", [1], [1]),
    ("since does not advance", [("A", 1), ("A", 5), ("B", 3)], "B", [3], [3]),
    ("challenger retries", [("A", 1), ("B", 1), ("B", 2)], "B", [2, 3], [3]),
    ("untimed owner row before the first timed one", [("A", None), ("A", 2)], "A", [1, 2], [1, 2]),
    ("untimed row of a displaced title", [("B", None), ("A", 2)], "A", [2], [2]),
    ("no timed row at all", [("A", None), ("B", None)], None, [1, 2], [1, 2]),
]


def _frame(spark, arrivals, position=7):
    rows = [
        ("PLtest", position, seq, title, None if s is None else T0 + dt.timedelta(seconds=s))
        for seq, (title, s) in enumerate(arrivals, start=1)
    ]
    return spark.createDataFrame(rows, "playlist_id STRING, position INT, seq BIGINT, title STRING, observed_at TIMESTAMP")


@pytest.mark.parametrize("name,arrivals,owner,one_pass,per_record", GOLDEN, ids=[g[0] for g in GOLDEN])
def test_golden_cases(spark, name, arrivals, owner, one_pass, per_record):
    df = _frame(spark, arrivals)
    keys = ["playlist_id", "position"]
    owners = position_owners(df, keys, time="observed_at")
    got_owner = [r["owner"] for r in owners.collect()]
    assert got_owner == ([owner] if owner else [])
    assert sorted(r["seq"] for r in evict_one_pass(df, owners, keys).collect()) == one_pass
    assert sorted(r["seq"] for r in evict_per_record(df, owners, keys).collect()) == per_record


def test_null_position_is_its_own_group(spark):
    rows = [("PL", None, 1, "A", T0), ("PL", None, 2, "B", T0 + dt.timedelta(seconds=3)), ("PL", 1, 3, "A", T0)]
    df = spark.createDataFrame(rows, "playlist_id STRING, position INT, seq BIGINT, title STRING, observed_at TIMESTAMP")
    owners = {(r["position"], r["owner"]) for r in position_owners(df, ["playlist_id", "position"], time="observed_at").collect()}
    assert owners == {(None, "B"), (1, "A")}


def test_resumed_fold_matches_full_fold(spark):
    arrivals = [("A", 1), ("B", 4), ("A", 3), ("C", 9), ("C", 10), ("B", 11)]
    keys = ["playlist_id", "position"]
    df = _frame(spark, arrivals)
    first = position_owners(df.where("seq <= 3"), keys, time="observed_at")
    resumed = position_owners(df.where("seq > 3"), keys, time="observed_at", initial=first)
    full = position_owners(df, keys, time="observed_at")
    assert resumed.collect() == full.collect()


events = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C"]), st.one_of(st.none(), st.integers(0, 6))), min_size=1, max_size=12
)


@settings(max_examples=40, deadline=None)
@given(st.lists(events, min_size=1, max_size=4))
def test_random_groups_match_sequential_rules(spark, groups):
    rows, expected_one, expected_rec, expected_owner = [], set(), set(), {}
    seq = 0
    for pos, arrivals in enumerate(groups, start=1):
        group_rows = []
        for title, s in arrivals:
            seq += 1
            group_rows.append((seq, title, s))
            rows.append(("PL", pos, seq, title, None if s is None else T0 + dt.timedelta(seconds=s)))
        expected_one |= {r[0] for r in one_pass_kept(group_rows)}
        expected_rec |= {r[0] for r in per_record_kept(group_rows)}
        state = fold_owner(group_rows)
        if state:
            expected_owner[pos] = (state[0], state[2])
    df = spark.createDataFrame(rows, "playlist_id STRING, position INT, seq BIGINT, title STRING, observed_at TIMESTAMP")
    keys = ["playlist_id", "position"]
    owners = position_owners(df, keys, time="observed_at").persist()
    assert {r["position"]: (r["owner"], r["since_seq"]) for r in owners.collect()} == expected_owner
    assert {r["seq"] for r in evict_one_pass(df, owners, keys).collect()} == expected_one
    assert {r["seq"] for r in evict_per_record(df, owners, keys).collect()} == expected_rec


@settings(max_examples=25, deadline=None)
@given(st.lists(events, min_size=1, max_size=3), st.integers(2, 9))
def test_groups_split_over_partitions_match_sequential_rules(spark, groups, parts):
    rows, expected_owner = [], {}
    seq = 0
    for pos, arrivals in enumerate(groups, start=1):
        group_rows = []
        for title, s in arrivals * 3:
            seq += 1
            group_rows.append((seq, title, s))
            rows.append(("PL", pos, seq, title, None if s is None else T0 + dt.timedelta(seconds=s)))
        state = fold_owner(group_rows)
        if state:
            first = next(r[0] for r in group_rows if r[2] is not None)
            expected_owner[pos] = (state[0], state[2], first)
    df = spark.createDataFrame(rows, "playlist_id STRING, position INT, seq BIGINT, title STRING, observed_at TIMESTAMP")
    owners = position_owners(df, ["playlist_id", "position"], time="observed_at", partitions=parts)
    assert {r["position"]: (r["owner"], r["since_seq"], r["first_seq"]) for r in owners.collect()} == expected_owner


def test_one_large_group_over_many_partitions(spark):
    import random

    rnd = random.Random(7)
    rows, plain = [], []
    t = 0
    for seq in range(1, 3001):
        t += rnd.choice([-3, 0, 1, 2, 5])
        title = rnd.choice(["A", "B", "C", "D"])
        ts = None if rnd.random() < 0.05 else t
        rows.append(("PL", 1, seq, title, None if ts is None else T0 + dt.timedelta(seconds=ts + 10_000)))
        plain.append((seq, title, ts))
    df = spark.createDataFrame(rows, "playlist_id STRING, position INT, seq BIGINT, title STRING, observed_at TIMESTAMP")
    got = position_owners(df, ["playlist_id", "position"], time="observed_at", partitions=40).collect()
    state = fold_owner(plain)
    assert [(r["owner"], r["since_seq"]) for r in got] == [(state[0], state[2])]


def test_long_tenure_needs_no_further_pass(spark, monkeypatch):
    """One title that holds a position over 40 partitions is settled from their summaries."""
    passes, settle = [], eviction.settle_stretches

    def counted(exits, order_of, summaries, fold_again):
        settle(exits, order_of, summaries, lambda entries: passes.append(len(entries)) or fold_again(entries))
        assert len(order_of) > 20

    monkeypatch.setattr(eviction, "settle_stretches", counted)
    df = _frame(spark, [("B", 1), *(("A", second) for second in range(2, 2002))])
    owner = position_owners(df, ["playlist_id", "position"], time="observed_at", partitions=40).first()
    assert (owner["owner"], owner["since_seq"], owner["first_seq"], passes) == ("A", 2, 1, [])


def _takeovers(rows):
    out, state = [], None
    for seq, title, t in rows:
        if t is None:
            continue
        if state is None or (title != state[0] and t > state[1]):
            state = (title, t, seq)
            out.append((title, seq))
    return out


@settings(max_examples=25, deadline=None)
@given(st.lists(events, min_size=1, max_size=3), st.integers(1, 9))
def test_takeovers_match_sequential_rules(spark, groups, parts):
    rows, expected = [], set()
    seq = 0
    for pos, arrivals in enumerate(groups, start=1):
        group_rows = []
        for title, s in arrivals * 2:
            seq += 1
            group_rows.append((seq, title, s))
            rows.append(("PL", pos, seq, title, None if s is None else T0 + dt.timedelta(seconds=s)))
        expected |= {(pos, title, sq) for title, sq in _takeovers(group_rows)}
    df = spark.createDataFrame(rows, "playlist_id STRING, position INT, seq BIGINT, title STRING, observed_at TIMESTAMP")
    got = position_owners(df, ["playlist_id", "position"], time="observed_at", partitions=parts, takeovers=True)
    assert {(r["position"], r["owner"], r["since_seq"]) for r in got.collect()} == expected


def test_one_row_of_each_run_is_decisive_when_times_rise():
    titles = np.array(list("AAAABBBBBAAC"))
    new_run = np.append(True, titles[1:] != titles[:-1])
    new_group = np.arange(12) == 0
    assert eviction.decisive_rows(new_group, new_run, np.arange(12), None, False)[0].tolist() == [0, 4, 9, 11]
    # The same rows in two batches: the second begins within a settled run.
    rest = eviction.decisive_rows(new_group[6:], new_run[6:], np.arange(6, 12), 5, True)
    assert rest[0].tolist() == [3, 5] and rest[1]


@given(st.lists(st.tuples(st.integers(0, 2), st.sampled_from(["A", "B", None]), st.integers(0, 9)), min_size=1, max_size=40),
       st.integers(1, 40), st.one_of(st.none(), st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 9))))
def test_setting_rows_aside_changes_no_owner(rows, size, entry):
    rows = sorted(rows, key=lambda r: r[0])
    table = pd.DataFrame({"__k0": [str(r[0]) for r in rows], "__pid": 0, "__seq": range(len(rows)),
                          "__title": [r[1] for r in rows], "__t": [r[2] for r in rows], "__first": float("nan")})
    entries = {((str(rows[0][0]),), 0): (*entry, -1, -1)} if entry else {}
    want, changes = {}, []
    for seq, (group, title, t) in enumerate(rows):
        key = (str(group),)
        before = want[key][0] if key in want else entries.get((key, 0))
        state = eviction._step(before, seq, title, t, None)
        if state is not before:
            changes.append((key, 0, title, t, seq))
        seen = [r for r in rows if r[0] == group]
        want[key] = (state, len({r[1] for r in seen}) == 1, max(r[2] for r in seen))
    found: list = []
    batches = (table.iloc[i : i + size] for i in range(0, len(table), size))
    got = {key: (state, alone, latest) for key, _, _, state, alone, latest in eviction._runs(batches, 1, entries, found)}
    assert got == want and found == changes
