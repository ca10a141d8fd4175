"""Hourly aggregates of a stream: activity by arrival hour and snapshots by event hour.

Each micro-batch logs the messages that were not logged before and counts the
hours they belong to again from the whole log.  An hour is therefore complete
once its last message has been read, in whatever order and batches the
messages come.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartrank.operators.decode import decode_messages
from chartrank.operators.versioned import null_safe
from chartrank.session import path_status
from chartrank.streaming.ingest import unseen, write_batch
from chartrank.streaming.sources import run_available

# Event hours take messages that arrive up to this long after the hour's end.
EVENT_LATENESS = "2 hours"
HOURLY_DDL = "playlist_id STRING, hour TIMESTAMP, messages BIGINT, accepted BIGINT, titles BIGINT"
EVENT_DDL = ("playlist_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, snapshots BIGINT, approx_titles BIGINT, "
             "best_position INT, max_streams BIGINT")


def start_hourly_activity(messages: DataFrame, log_path: str, out_path: str, checkpoint: str):
    """Messages, accepted snapshots and distinct titles per playlist and arrival hour."""
    rows = decode_messages(messages).select(
        "partition", "offset", "playlist_id", F.date_trunc("hour", "timestamp").alias("hour"),
        F.col("reason").isNull().alias("ok"), "title")

    def count(log: DataFrame) -> DataFrame:
        return log.groupBy("playlist_id", "hour").agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if("ok").alias("accepted"),
            F.count_distinct(F.when(F.col("ok"), F.col("title"))).alias("titles"))

    return _start(rows, count, "hour", log_path, out_path, checkpoint)


def start_event_time_windows(messages: DataFrame, log_path: str, out_path: str, checkpoint: str, lateness: str = EVENT_LATENESS):
    """Snapshots per playlist and event-time hour, without messages that arrived
    more than ``lateness`` after the end of their hour.

    A message's own arrival time decides, not when the stream reads it.
    """
    start = F.date_trunc("hour", "observed_at")
    timed = decode_messages(messages).where(F.col("reason").isNull() & F.col("observed_at").isNotNull())
    rows = timed.withColumns({"window_start": start, "window_end": start + F.expr("INTERVAL 1 HOUR")}).where(
        F.col("timestamp") <= F.col("window_end") + F.expr(f"INTERVAL {lateness}"))
    rows = rows.select("partition", "offset", "playlist_id", "window_start", "window_end", "title", "position", "streams")

    def count(log: DataFrame) -> DataFrame:
        return log.groupBy("playlist_id", "window_start", "window_end").agg(
            F.count(F.lit(1)).alias("snapshots"),
            F.approx_count_distinct("title").alias("approx_titles"),
            F.min("position").alias("best_position"),
            F.max("streams").alias("max_streams"))

    return _start(rows, count, "window_start", log_path, out_path, checkpoint)


def _start(rows: DataFrame, count: Callable[[DataFrame], DataFrame], hour: str, log_path: str, out_path: str, checkpoint: str):
    spark = rows.sparkSession

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(unseen(batch, log_path, batch_id), log_path, batch_id)
        batch.unpersist()
        log = spark.read.schema(f"{rows.schema.toDDL()}, batch_id BIGINT").parquet(log_path).where(F.col("batch_id") <= batch_id)
        touched = log.where(F.col("batch_id") == batch_id).select("playlist_id", hour).distinct()
        # The range of hours lets Parquet statistics skip most of an orderly log.
        low, high = touched.agg(F.min(hour), F.max(hour)).first()
        near = log.where(F.col(hour).between(low, high) | F.col(hour).isNull())
        counted = count(near.join(touched, null_safe(near, touched, ["playlist_id", hour]), "left_semi"))
        counted.write.mode("overwrite").parquet(os.path.join(out_path, f"batch_id={batch_id}"))

    return run_available(rows.writeStream.foreachBatch(per_batch), checkpoint)


def read_hours(spark: SparkSession, out_path: str, ddl: str) -> DataFrame:
    """The latest count of every hour; ``ddl`` has the playlist and the hour as its first two columns."""
    if path_status(spark, out_path) is None:
        return spark.createDataFrame([], ddl)
    counts = spark.read.schema(f"{ddl}, batch_id BIGINT").parquet(out_path)
    keys, columns = counts.columns[:2], counts.columns[2:-1]
    latest = counts.groupBy(*keys).agg(F.max_by(F.struct(*columns), "batch_id").alias("row"))
    return latest.select(*keys, "row.*")
