"""Position owners kept current across micro-batches, in whatever order messages arrive.

Ownership follows the order of ``seq``.  A batch whose rows all come after
those already folded resumes from the saved owners.  Where a position gets a
row from before its last one, its whole history is folded again from the log of
accepted rows; other positions are not touched by that.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartrank.operators.eviction import position_owners
from chartrank.operators.versioned import VersionedTable, null_safe
from chartrank.streaming.ingest import history_and_key, unseen, write_batch

OWNER_KEYS = ["playlist_id", "position"]


def log_rows(accepted: DataFrame, log_path: str, batch_id: int) -> DataFrame:
    """Store a batch's accepted messages as history rows, without landed copies, and return them as stored."""
    return log_new_rows(unseen(accepted, log_path, batch_id), log_path, batch_id)


def log_new_rows(new: DataFrame, log_path: str, batch_id: int) -> DataFrame:
    """As ``log_rows``, for messages from which copies have been removed already."""
    write_batch(new.select(*history_and_key()), log_path, batch_id)
    return new.sparkSession.read.parquet(os.path.join(log_path, f"batch_id={batch_id}"))


def advance_owners(rows: DataFrame, log_path: str, owners: VersionedTable, batch_id: int) -> tuple[DataFrame | None, DataFrame | None]:
    """Write the owners after a batch as version ``batch_id + 1``.

    Returns the positions that had to be folded again and their earlier rows
    (both None in the first batch).
    """
    version = batch_id + 1
    reach = rows.where(F.col("observed_at").isNotNull()).groupBy(*OWNER_KEYS).agg(F.min("seq").alias("low"), F.max("seq").alias("last_seq"))
    previous = owners.latest(before=version)
    late = earlier = initial = None
    last = reach.drop("low")
    if previous is not None:
        saved = owners.read(previous)
        behind = saved.join(reach.select(*OWNER_KEYS, "low"), null_safe(saved, reach, OWNER_KEYS))
        late = behind.where("low < last_seq").select(*[saved[k] for k in OWNER_KEYS]).persist()
        log = rows.sparkSession.read.parquet(log_path).where(F.col("batch_id") < batch_id).select(*rows.columns)
        earlier = log.join(late, null_safe(log, late, OWNER_KEYS), "left_semi")
        initial = saved.join(late, null_safe(saved, late, OWNER_KEYS), "left_anti").drop("last_seq")
        last = last.unionByName(saved.select(*last.columns)).groupBy(*OWNER_KEYS).agg(F.max("last_seq").alias("last_seq"))
    folded = position_owners(rows if earlier is None else rows.unionByName(earlier), OWNER_KEYS, time="observed_at", initial=initial)
    owners.write(folded.join(last, null_safe(folded, last, OWNER_KEYS)).select(folded["*"], last["last_seq"]), version)
    return late, earlier
