"""Keyed state kept across micro-batches: position owners and the current chart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartrank.operators.decode import decode_messages, to_history
from chartrank.operators.versioned import VersionedTable
from chartrank.streaming.owners import OWNER_KEYS, advance_owners, log_rows
from chartrank.streaming.sources import run_available

def start_owner_stream(messages: DataFrame, table: VersionedTable, log_path: str, checkpoint: str):
    """Keep the owner table current: every batch writes a new version of it."""
    accepted = decode_messages(messages).where(F.col("reason").isNull())

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        advance_owners(log_rows(batch.persist(), log_path, batch_id), log_path, table, batch_id)
        batch.unpersist()

    return run_available(accepted.writeStream.foreachBatch(per_batch), checkpoint)


CHART_FIELDS = ["seq", "title", "artist", "streams", "likes", "comments", "observed_at"]


def start_current_chart(messages: DataFrame, table: VersionedTable, checkpoint: str):
    """Latest snapshot per (playlist, position), by highest seq whatever its time.

    A streaming aggregation keeps one row per position; updated positions are
    upserted into the chart table after every batch.
    """
    history = to_history(decode_messages(messages).where(F.col("reason").isNull()))
    latest = history.groupBy(*OWNER_KEYS).agg(F.max_by(F.struct(*CHART_FIELDS), F.col("seq")).alias("__l"))
    rows = latest.select(*OWNER_KEYS, *[F.col(f"__l.{c}").alias(c) for c in CHART_FIELDS])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.where(F.col("position").isNotNull()), version=batch_id + 1, prefer="seq")

    return run_available(rows.writeStream.outputMode("update").foreachBatch(per_batch), checkpoint)
