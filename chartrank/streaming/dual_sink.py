"""Every accepted message goes both to the evicting history and to the raw-event index.

Per micro-batch (all outputs keyed by batch id, so a replay overwrites its own):

1. the batch's accepted messages are written as raw-event index documents, in
   bulk format too, and delivered by the caller's sender if there is one;
2. the owner table is advanced from its previous version with the batch's rows;
3. a new version of the evicted history is written: the previous survivors plus
   the batch's rows, filtered by per-record eviction under the new owners.

A row evicted once is never kept by a later owner state, so filtering the
previous survivors is the same as evicting the whole history again.  Positions
that get a row from before their last one are evicted again from the log of all
accepted rows, so the order of arrival does not matter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartrank.operators.decode import decode_messages
from chartrank.operators.eviction import evict_per_record
from chartrank.operators.versioned import VersionedTable, null_safe
from chartrank.schemas import HISTORY_COLUMNS
from chartrank.sources import search_index
from chartrank.streaming.ingest import unseen
from chartrank.streaming.owners import OWNER_KEYS, advance_owners, log_new_rows
from chartrank.streaming.sources import run_available


def start_dual_sink(
    messages: DataFrame, root: str, checkpoint: str,
    index: str = search_index.RAW_EVENT_INDEX, sender: search_index.Sender | None = None,
):
    """Start the stream; documents that ``sender`` fails to index are listed under ``root/delivery``."""
    spark = messages.sparkSession
    needed = [*(c for c in HISTORY_COLUMNS if c != "seq"), "partition", "offset", "value_text"]
    decoded = decode_messages(messages, needed).where(F.col("reason").isNull())
    owners = VersionedTable(spark, os.path.join(root, "owners"), OWNER_KEYS)
    history = VersionedTable(spark, os.path.join(root, "history"), ["playlist_id", "seq"])
    index_path, log_path = os.path.join(root, "raw_event_index"), os.path.join(root, "log")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        # Both outputs hold the same messages: copies are removed once for the two.
        new = unseen(batch, index_path, batch_id).persist()
        docs = new.select(
            "partition",
            "offset",
            F.concat_ws("-", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("doc_id"),
            "playlist_id",
            F.col("offset").alias("seq"),
            F.col("value_text").alias("document"),
        )
        docs.write.mode("overwrite").parquet(os.path.join(index_path, f"batch_id={batch_id}"), compression="zstd")
        stored = spark.read.schema(docs.schema).parquet(os.path.join(index_path, f"batch_id={batch_id}"))
        search_index.export(stored, os.path.join(root, "delivery", f"batch_id={batch_id}"), index, sender)
        version = batch_id + 1
        rows = log_new_rows(new, log_path, batch_id)
        new.unpersist()
        batch.unpersist()
        late, earlier = advance_owners(rows, log_path, owners, batch_id)
        candidates = rows.select(*HISTORY_COLUMNS)
        previous = history.latest(before=version)
        if previous is not None:
            kept = history.read(previous).select(*HISTORY_COLUMNS)
            kept = kept.join(late, null_safe(kept, late, OWNER_KEYS), "left_anti")
            candidates = candidates.unionByName(kept).unionByName(earlier.select(*HISTORY_COLUMNS))
        history.write(evict_per_record(candidates, owners.read(version), OWNER_KEYS), version)

    return run_available(decoded.writeStream.foreachBatch(per_batch), checkpoint)


def dual_sink_result(spark: SparkSession, root: str) -> DataFrame:
    """Every indexed message with whether its row remains in the final history."""
    docs = spark.read.parquet(os.path.join(root, "raw_event_index")).select("doc_id", "playlist_id", "seq")
    history = VersionedTable(spark, os.path.join(root, "history"), ["playlist_id", "seq"])
    kept = history.read().select("playlist_id", "seq", F.lit(True).alias("in_history"))
    out = docs.join(kept, ["playlist_id", "seq"], "left")
    return out.select("doc_id", "playlist_id", "seq", F.coalesce("in_history", F.lit(False)).alias("in_history"))
