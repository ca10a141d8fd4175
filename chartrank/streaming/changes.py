"""Changes of chart positions' owners, reported once, in the micro-batch that brings them.

Spark's state store keeps each position's current owner; ownership follows the
rules of ``operators.eviction``.  The topic must be read in the order of its
offsets, as it is from the broker or from files in order of arrival: what has
been reported stays, so a message from before a position's last one counts as a
repeated delivery.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from chartrank.operators.decode import decode_messages
from chartrank.session import path_status, ship_by_value
from chartrank.streaming.owners import OWNER_KEYS
from chartrank.streaming.sources import run_available, state_in_rocksdb

ship_by_value(__name__)

_STATE = "last_seq long, change long, title string, since long"
_REPORTED = "playlist_id string, position int, change long, title string, since long, since_seq long, previous_title string, previous_since long"
CHANGE_DDL = ("playlist_id STRING, position INT, change BIGINT, title STRING, since TIMESTAMP, since_seq BIGINT, "
              "previous_title STRING, previous_since TIMESTAMP")


class OwnerChanges(StatefulProcessor):
    """Times are microseconds since 1970."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.owner = handle.getValueState("owner", _STATE)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        last, change, title, since = self.owner.get() if self.owner.exists() else (-1, 0, None, None)
        batch = pd.concat(rows).drop_duplicates("seq").sort_values("seq")
        batch = batch[batch["seq"] > last]
        if batch.empty:
            return
        reported = []
        for seq, name, time in zip(batch["seq"].tolist(), batch["title"].tolist(), batch["time"].tolist()):
            if not change or (name != title and time > since):
                change += 1
                reported.append((*key, change, name, time, seq, title, since))
                title, since = name, time
        self.owner.update((int(batch["seq"].iloc[-1]), change, title, since))
        if reported:
            made = pd.DataFrame(reported, columns=[c.split()[0] for c in _REPORTED.split(", ")])
            yield made.astype({"position": "Int32", "previous_since": "Int64"})

    def close(self) -> None:
        pass


def start_owner_changes(messages: DataFrame, out_path: str, checkpoint: str, every: str | None = None):
    """Append every takeover to the Parquet table at ``out_path``."""
    decoded = decode_messages(messages).where(F.col("reason").isNull() & F.col("observed_at").isNotNull())
    rows = decoded.select(*OWNER_KEYS, F.col("offset").alias("seq"), "title", F.unix_micros("observed_at").alias("time"))
    changes = rows.groupBy(*OWNER_KEYS).transformWithStateInPandas(OwnerChanges(), _REPORTED, "append", "none")
    timed = changes.withColumns({c: F.timestamp_micros(c) for c in ("since", "previous_since")})
    with state_in_rocksdb(messages.sparkSession):
        return run_available(timed.writeStream.format("parquet").option("path", out_path), checkpoint, every)


def read_changes(spark: SparkSession, out_path: str) -> DataFrame:
    if path_status(spark, out_path) is None:
        return spark.createDataFrame([], CHANGE_DDL)
    return spark.read.schema(CHANGE_DDL).parquet(out_path)
