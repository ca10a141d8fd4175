"""Streaming sources: the live topic, or landed message files replayed as a stream."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartrank.schemas import MESSAGE_DDL
from chartrank.session import path_status
from chartrank.sources.topic import TOPIC


def kafka_stream(spark: SparkSession, servers: str, topic: str = TOPIC, max_offsets: int | None = None) -> DataFrame:
    """The topic itself (needs Spark's Kafka connector on the classpath)."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    if max_offsets:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets)
    return reader.option("startingOffsets", "earliest").load()


def landed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None, schema: StructType | str = MESSAGE_DDL) -> DataFrame:
    """Landed topic envelopes, or rows of another ``schema`` (Parquet), read as a stream.

    ``path`` may be a folder of files or a single file; for a file, its folder
    is watched with a filter on the file name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "*" not in path and path_status(spark, path) == "file":
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def run_available(writer, checkpoint: str, every: str | None = None):
    """Start a checkpointed stream.

    By default it processes everything available now and stops (the call
    returns when it is done).  With ``every`` (e.g. ``"1 minute"``) it keeps
    running on that processing-time trigger and the running query is returned.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


@contextmanager
def state_in_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which keyed processors need; they remember it over restarts."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)
