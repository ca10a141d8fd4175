"""Position ownership and eviction.

For each group (a playlist's chart position) the rows that carry a valid time
are visited in seq order:

  1. the first becomes the owner; its time is ``since`` and its seq ``since_seq``;
  2. a later row takes over only if its title differs from the owner's and its
     time is strictly later than ``since``;
  3. a row with the owner's title changes nothing (``since`` does not advance).

Ties in time therefore keep the incumbent.  Two evictions follow from the
final state of that fold:

* one pass: keep a row when its group has no owner or its title is the owner;
* per record (the net effect of evicting after every appended row, starting
  from an empty history): as one pass, but of the owner's rows keep only those
  since its last takeover; when ownership never changed, all of them.

The fold is sequential inside a group, yet one group may hold a large share
of all rows.  Rows are therefore range-partitioned on (group, seq), so Spark's
sampled bounds split a heavy group over many tasks, and checkpointed so every
pass sees the same partitions.  Rows that cannot change an owner are set aside a
batch at a time, usually all but one of each run of equal titles.  Each task folds its stretch of every group
from an empty state, streaming Arrow batches with constant state per group.
A group that spans several partitions (at most one per partition boundary)
then needs the true state entering each later stretch.  A stretch that holds
only the entering owner's title, or no time after its takeover, leaves the state
as it is; its summary row tells.  Any other is folded again from the previous
stretch's exit, until no entry state changes.  It usually reaches the same state
from any entry after its first takeover, so one extra pass normally settles
every group.  The table of split stretches is bounded by the partition count and
is the only thing that goes to the driver or is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartrank.session import ship_by_value, work_root

ship_by_value(__name__)

OWNER_FIELDS = ["owner", "since", "since_seq", "first_seq"]


def _step(state, seq, title, t, first):
    """One row of the fold; a row with ``first`` set is a saved state to resume from."""
    if state is None or first is not None:
        return (title, t, seq, seq if first is None else first)
    owner, since, since_seq, first_seq = state
    if title != owner and t > since:
        return (title, t, seq, first_seq)
    return state


def _changed(column: np.ndarray) -> np.ndarray:
    """Whether each value but the first differs from the one before it."""
    return (column[1:] != column[:-1]).astype(bool)


def decisive_rows(
    new_group: np.ndarray, new_run: np.ndarray, times: np.ndarray, bound: int | None, settled: bool
) -> tuple[np.ndarray, bool]:
    """Which rows of a batch may change an owner, and whether the batch's last run is settled.

    A run is a group's neighbouring rows with equal titles.  Its first row later
    than every earlier time of the group makes its title the owner, if it is
    not yet, so the rest of the run changes nothing.  With rising times that
    leaves one row for each run.  ``bound`` is the latest time before the batch in
    its first group, and ``settled`` tells whether the run that goes on into the batch had such a row.
    """
    group, run = np.cumsum(new_group), np.cumsum(new_run)
    earlier = np.roll(pd.Series(times).groupby(group).cummax().to_numpy(), 1)
    earlier[new_group] = earlier[0] = np.iinfo(np.int64).min
    if bound is not None:
        first = group == group[0]
        earlier[first] = np.maximum(earlier[first], bound)
    later = times > earlier
    so_far = pd.Series(later).groupby(run).cumsum().to_numpy() + (settled & (run == 0))
    return np.flatnonzero(so_far - later == 0), bool(so_far[-1])


def _runs(batches: Iterator[pd.DataFrame], n_keys: int, entries: dict, takeovers: list | None = None):
    """Fold every group stretch of one partition; yields (key, pid, entry_used, exit,
    whether all its titles are equal, latest time).

    With ``takeovers`` every row that becomes owner is appended to it as
    (key, pid, title, time, seq).
    """
    key_cols = [f"__k{i}" for i in range(n_keys)]
    current = None
    state = None
    pid = None
    used = None
    only, alone, latest = None, True, None
    title_before, settled = None, False
    for pdf in batches:
        if pdf.empty:
            continue
        *key_values, titles = (pdf[c].astype(object).where(pdf[c].notna(), None).to_numpy() for c in [*key_cols, "__title"])
        times, pids = pdf["__t"].to_numpy(), pdf["__pid"].to_numpy()
        first_key = tuple(c[0] for c in key_values)
        goes_on = first_key == current
        # Only a partition's first group can have an entry state.
        entry = used if goes_on else entries.get((first_key, int(pids[0])))
        known = [t for t in (latest if goes_on else None, entry and entry[1]) if t is not None]
        new_group = np.append(not goes_on, np.logical_or.reduce([_changed(c) for c in key_values]))
        new_run = new_group | np.append(not goes_on or titles[0] != title_before, _changed(titles))
        kept, settled = decisive_rows(new_group, new_run, times, max(known, default=None), settled)
        title_before = titles[-1]
        group = np.cumsum(new_group) - new_group[0]
        highest = np.maximum.reduceat(times, np.searchsorted(group, np.arange(group[-1] + 1))).tolist()
        if goes_on:
            latest = max(latest, highest[0])

        columns = [c[kept].tolist() for c in (pids, pdf["__seq"].to_numpy(), titles, times, pdf["__first"].to_numpy(), group)]
        for key, p, seq, title, t, first, g in zip(zip(*(c[kept].tolist() for c in key_values)), *columns):
            first = None if pd.isna(first) else int(first)
            if key != current:
                if current is not None:
                    yield current, pid, used, state, alone, latest
                current, pid = key, p
                only, alone, latest = title, True, highest[g]
                used = entries.get((key, p))
                state = used
            alone = alone and title == only
            before = state
            state = _step(state, seq, title, t, first)
            if takeovers is not None and state is not before and first is None:
                takeovers.append((key, p, title, t, seq))
    if current is not None:
        yield current, pid, used, state, alone, latest


def _fold_partition(batches: Iterator[pd.DataFrame], n_keys: int, entries: dict, only_entries: bool) -> Iterator[pd.DataFrame]:
    """Fold every group stretch of a partition.  With ``only_entries`` only the
    partition's first stretch (the only one that can continue a group from the
    previous partition) is folded again, from its given entry state."""
    key_cols = [f"__k{i}" for i in range(n_keys)]
    columns = [*key_cols, "__pid", "owner", "__since", "since_seq", "first_seq", "__alone", "__latest"]
    out: list[tuple] = []
    for key, pid, used, state, alone, latest in _runs(batches, n_keys, entries):
        if only_entries:
            if used is not None:
                out.append((*key, pid, *state, alone, latest))
            break
        out.append((*key, pid, *state, alone, latest))
        if len(out) >= 10_000:
            yield pd.DataFrame(out, columns=columns)
            out = []
    if out:
        yield pd.DataFrame(out, columns=columns)


def _takeover_partition(batches: Iterator[pd.DataFrame], n_keys: int, entries: dict, only_entries: bool) -> Iterator[pd.DataFrame]:
    """Every takeover row of a partition's stretches (of its first stretch only,
    folded from its entry state, with ``only_entries``)."""
    key_cols = [f"__k{i}" for i in range(n_keys)]
    found: list = []
    for _ in _runs(batches, n_keys, entries, found):
        if only_entries:
            break
    if only_entries:
        first_key = found[0][0] if found else None
        found = [f for f in found if f[0] == first_key and (f[0], f[1]) in entries]
    rows = [(*key, pid, title, t, seq) for key, pid, title, t, seq in found]
    if rows:
        yield pd.DataFrame(rows, columns=[*key_cols, "__pid", "owner", "__since", "since_seq"])


def position_owners(
    rows: DataFrame,
    keys: list[str],
    seq: str = "seq",
    title: str = "title",
    time: str = "time",
    initial: DataFrame | None = None,
    partitions: int | None = None,
    takeovers: bool = False,
) -> DataFrame:
    """One row per group with an owner: keys, owner, since, since_seq, first_seq.

    With ``takeovers`` the result is instead one row per takeover (the first
    owner included): keys, owner, since, since_seq.

    ``first_seq`` is the seq of the group's first row with a valid time.  With
    ``initial`` (a previous result of this function) the fold resumes from that
    saved state, which lets a table of owners be updated batch by batch.
    """
    spark = rows.sparkSession
    work_root(spark)
    key_types = {f.name: f.dataType for f in rows.schema.fields if f.name in keys}
    n = len(keys)
    key_names = [f"__k{i}" for i in range(n)]
    staged = rows.where(F.col(time).isNotNull()).select(
        *[F.col(k).cast("string").alias(f"__k{i}") for i, k in enumerate(keys)],
        F.lit(1).alias("__init"),
        F.col(seq).cast("long").alias("__seq"),
        F.col(title).cast("string").alias("__title"),
        F.unix_micros(F.col(time)).alias("__t"),
        F.lit(None).cast("long").alias("__first"),
    )
    if initial is not None:
        saved = initial.select(
            *[F.col(k).cast("string").alias(f"__k{i}") for i, k in enumerate(keys)],
            F.lit(0).alias("__init"),
            F.col("since_seq").cast("long").alias("__seq"),
            F.col("owner").cast("string").alias("__title"),
            F.unix_micros(F.col("since")).alias("__t"),
            F.col("first_seq").cast("long").alias("__first"),
        )
        staged = saved.unionByName(staged)
    order = [*key_names, "__init", "__seq"]
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = staged.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    ordered = ordered.withColumn("__pid", F.spark_partition_id()).checkpoint(eager=True)
    out_schema = T.StructType(
        [T.StructField(k, T.StringType()) for k in key_names]
        + [
            T.StructField("__pid", T.IntegerType()),
            T.StructField("owner", T.StringType()),
            T.StructField("__since", T.LongType()),
            T.StructField("since_seq", T.LongType()),
            T.StructField("first_seq", T.LongType()),
        ]
    )

    summary = [T.StructField("__alone", T.BooleanType()), T.StructField("__latest", T.LongType())]

    def run(entries: dict, only_entries: bool) -> DataFrame:
        return ordered.mapInPandas(
            lambda it: _fold_partition(it, n, entries, only_entries), T.StructType([*out_schema.fields, *summary]))

    def states(rows: list) -> dict:
        return {
            (tuple(r[k] for k in key_names), r["__pid"]): (r["owner"], r["__since"], r["since_seq"], r["first_seq"])
            for r in rows
        }

    # Written once to the checkpoint folder: both uses below read it back, and
    # no executor memory stays pinned after the call (it runs per micro-batch).
    stretches = run({}, False).checkpoint(eager=True)
    split_keys = stretches.groupBy(*key_names).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").drop("__n")
    cond = [stretches[k].eqNullSafe(split_keys[k]) for k in key_names]
    split = stretches.join(split_keys, cond, "left_semi").collect()
    exits = states(split)
    order_of = _stretch_order(exits)
    summaries = {(tuple(r[k] for k in key_names), r["__pid"]): (r["__alone"], r["__latest"]) for r in split}
    settle_stretches(exits, order_of, summaries, lambda entries: states(run(entries, True).collect()))
    if takeovers:
        return _takeover_rows(spark, ordered, n, key_names, keys, key_types, exits, order_of, stretches, split_keys, cond)
    rows_out = []
    for s, (prev, nxt) in order_of.items():
        if nxt is None:
            first = s
            while order_of[first][0] is not None:
                first = order_of[first][0]
            owner, since, since_seq, _ = exits[s]
            rows_out.append((*s[0], s[1], owner, since, since_seq, exits[first][3]))
    final_split = spark.createDataFrame(rows_out, out_schema)
    single = stretches.join(split_keys, cond, "left_anti").select(*out_schema.names)
    folded = single.unionByName(final_split)
    return folded.select(
        *[F.col(f"__k{i}").cast(key_types[k]).alias(k) for i, k in enumerate(keys)],
        "owner",
        F.timestamp_micros("__since").alias("since"),
        "since_seq",
        "first_seq",
    )


def _takeover_rows(spark, ordered, n, key_names, keys, key_types, exits, order_of, stretches, split_keys, cond) -> DataFrame:
    """Takeovers of every group: first stretches and unsplit groups from the
    plain fold, later stretches folded again from their settled entry states."""
    schema = T.StructType(
        [T.StructField(k, T.StringType()) for k in key_names]
        + [
            T.StructField("__pid", T.IntegerType()),
            T.StructField("owner", T.StringType()),
            T.StructField("__since", T.LongType()),
            T.StructField("since_seq", T.LongType()),
        ]
    )
    entries = {s: exits[prev] for s, (prev, _) in order_of.items() if prev is not None}
    plain = ordered.mapInPandas(lambda it: _takeover_partition(it, n, {}, False), schema)
    later = ordered.mapInPandas(lambda it: _takeover_partition(it, n, entries, True), schema)
    continuing = spark.createDataFrame([(*s[0], s[1]) for s in entries], T.StructType(schema.fields[: n + 1]))
    join_keys = [*key_names, "__pid"]
    plain = plain.join(continuing, [plain[k].eqNullSafe(continuing[k]) for k in join_keys], "left_anti")
    allrows = plain.unionByName(later)
    return allrows.select(
        *[F.col(f"__k{i}").cast(key_types[k]).alias(k) for i, k in enumerate(keys)],
        "owner",
        F.timestamp_micros("__since").alias("since"),
        "since_seq",
    )


def settle_stretches(exits: dict, order_of: dict, summaries: dict, fold_again: Callable[[dict], dict]) -> None:
    """Bring ``exits`` from those of folds that began empty to the true ones.

    ``summaries`` has, for each stretch, whether all its titles are equal and its
    latest time.  ``fold_again`` takes the entry states of some stretches and
    returns their exits; it is one Spark job, and is called only while a stretch
    may change a state that it has not been folded from.
    """
    alone_title = {s: exits[s][0] for s, (alone, _) in summaries.items() if alone}
    entered: dict = {}
    while True:
        entries = {}
        for s, (prev, _) in order_of.items():  # in partition order within a group
            if prev is None:
                continue
            entry = exits[prev]
            if entered.get(s) == entry[:3]:
                continue
            if summaries[s][1] <= entry[1] or (s in alone_title and alone_title[s] == entry[0]):
                exits[s], entered[s] = entry, entry[:3]
            else:
                entries[s] = entry
        if not entries:
            return
        exits.update(fold_again(entries))
        entered.update({s: entry[:3] for s, entry in entries.items()})


def _stretch_order(exits: dict) -> dict:
    """(previous, next) stretch of every stretch of a split group, in partition order."""
    by_group: dict = {}
    for key, pid in exits:
        by_group.setdefault(key, []).append(pid)
    order = {}
    for key, pids in by_group.items():
        pids.sort()
        for i, pid in enumerate(pids):
            prev = (key, pids[i - 1]) if i > 0 else None
            nxt = (key, pids[i + 1]) if i + 1 < len(pids) else None
            order[(key, pid)] = (prev, nxt)
    return order


def _with_owner(rows: DataFrame, owners: DataFrame, keys: list[str]) -> DataFrame:
    o = owners.select(*[F.col(k).alias(f"__o_{k}") for k in keys], *[F.col(c).alias(f"__{c}") for c in OWNER_FIELDS])
    cond = [rows[k].eqNullSafe(o[f"__o_{k}"]) for k in keys]
    return rows.join(o, cond, "left")


def _owner_since_takeover(seq: str, title: str):
    """An owner row that per-record eviction keeps: after the last takeover, or any
    time if ownership never changed."""
    return F.col(title).eqNullSafe(F.col("__owner")) & (
        (F.col(seq) >= F.col("__since_seq")) | (F.col("__since_seq") == F.col("__first_seq"))
    )


def evict_one_pass(rows: DataFrame, owners: DataFrame, keys: list[str], title: str = "title") -> DataFrame:
    """Rows whose group has no owner or whose title is the group's owner (NULL-safe)."""
    joined = _with_owner(rows, owners, keys)
    keep = F.col("__since_seq").isNull() | F.col(title).eqNullSafe(F.col("__owner"))
    return joined.where(keep).select(*rows.columns)


def evict_per_record(
    rows: DataFrame, owners: DataFrame, keys: list[str], seq: str = "seq", title: str = "title"
) -> DataFrame:
    """Rows left by evicting after every appended row, appended in seq order."""
    joined = _with_owner(rows, owners, keys)
    keep = F.col("__since_seq").isNull() | _owner_since_takeover(seq, title)
    return joined.where(keep).select(*rows.columns)


def in_per_record_history(rows: DataFrame, owners: DataFrame, keys: list[str], seq: str = "seq", title: str = "title") -> DataFrame:
    """All rows, with ``in_history`` telling whether per-record eviction keeps them."""
    joined = _with_owner(rows, owners, keys)
    keep = F.col("__since_seq").isNull() | F.coalesce(_owner_since_takeover(seq, title), F.lit(False))
    return joined.select(*rows.columns, keep.alias("in_history"))
