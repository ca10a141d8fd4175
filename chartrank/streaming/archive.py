"""The raw topic archived by arrival hour, and replayed from there.

Messages are stored byte for byte, also those that no other job accepts, under
``hour=<yyyyMMddHH>/batch_id=<n>``.  A replayed batch replaces its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartrank.functions.columns import utc_hour
from chartrank.schemas import MESSAGE_DDL
from chartrank.streaming.ingest import unseen
from chartrank.streaming.sources import run_available


def start_archive(messages: DataFrame, path: str, checkpoint: str, every: str | None = None):
    """Archive the stream, one row per (partition, offset)."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        new = unseen(batch, path, batch_id).withColumns({
            "hour": F.date_format("timestamp", "yyyyMMddHH"), "batch_id": F.lit(batch_id)})
        # Ranges rather than hours go to the tasks, so that a busy hour is written by several.
        ordered = new.repartitionByRange("hour", "partition", "offset").sortWithinPartitions("hour", "partition", "offset")
        ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch_id").parquet(path)

    return run_available(messages.writeStream.foreachBatch(per_batch), checkpoint, every)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived messages as they were landed, with the ``hour`` folder that each lies in."""
    return spark.read.schema(f"{MESSAGE_DDL}, hour STRING, batch_id BIGINT").parquet(path).drop("batch_id")


def contents(archived: DataFrame) -> DataFrame:
    """What the archive holds for every arrival hour and topic partition."""
    return archived.groupBy(utc_hour(F.col("timestamp")).alias("hour"), "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.sum(F.octet_length("value").cast("long")).alias("value_bytes"),
    )


def land_again(archived: DataFrame, path: str) -> None:
    """Land the archived messages in ``path`` once more, one arrival day after the other.

    A file stream reads older files first, so any streaming job pointed at
    ``path`` gets the days in the order in which they arrived.
    """
    day = F.left("hour", F.lit(8))
    for (arrived,) in archived.select(day.alias("day")).distinct().orderBy("day").collect():  # one row a day
        archived.where(F.col("hour").startswith(arrived)).drop("hour").write.mode("append").parquet(path)
