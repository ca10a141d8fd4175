"""Plain-Python statements of the sequential rules, used to check the Spark jobs."""

from __future__ import annotations

import csv
from collections import defaultdict

LEGACY_HEADER = "Id,DateTime,Title,Artist,Likes,Comments,Streams,Position"


def csv_cells(line: str) -> list[str]:
    return next(csv.reader([line]))


def fold_owner(rows):
    """rows: (seq, title, time) in seq order; time None = invalid.  Returns
    (owner, since, since_seq) or None."""
    state = None
    for seq, title, t, *_ in rows:
        if t is None:
            continue
        if state is None:
            state = (title, t, seq)
        elif title != state[0] and t > state[1]:
            state = (title, t, seq)
    return state


def one_pass_kept(rows):
    """Rows of one group kept by one-pass eviction."""
    state = fold_owner(sorted(rows, key=lambda r: r[0]))
    return [r for r in rows if state is None or r[1] == state[0]]


def per_record_kept(rows):
    """Literal simulation: append rows one at a time in seq order, evict the whole
    current history after each append (rows of one group)."""
    history = []
    for row in sorted(rows, key=lambda r: r[0]):
        history.append(row)
        history = one_pass_kept(history)
    return history


def by_group(rows, key):
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r)
    return groups
