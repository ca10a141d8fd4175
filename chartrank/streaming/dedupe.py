"""Removal of repeated deliveries: the same key and body, byte for byte.

Each micro-batch writes the lowest offset of every body that was not written
before with a lower one.  Earlier output is looked up by a stored hash of key and body,
so only that column is read again.  The hash is stored as text and shuffled as
bytes, which are half as many.  A lower offset can arrive after a higher
one; reading the result keeps the lowest of each body.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartrank.session import new_run_dir, path_status
from chartrank.streaming.sources import run_available

OUTPUT_COLUMNS = ["partition", "offset", "timestamp", "key", "value"]


def start_dedupe(messages: DataFrame, out_path: str, checkpoint: str):
    spark = messages.sparkSession
    text = messages.select(
        "partition", "offset", "timestamp", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    ).withColumn("body", F.unhex(F.sha2(F.concat(F.coalesce(F.sha2("key", 256), F.lit("none")), "value"), 256)))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        lowest = _lowest(batch)
        if path_status(spark, out_path):
            earlier = spark.read.parquet(out_path).where(F.col("batch_id") < batch_id).select(F.unhex("body").alias("body"), F.col("offset").alias("known"))
            lowest = lowest.join(earlier, (lowest["body"] == earlier["body"]) & (F.col("known") <= F.col("offset")), "left_anti")
        lowest.withColumn("body", F.lower(F.hex("body"))).write.mode("overwrite").parquet(os.path.join(out_path, f"batch_id={batch_id}"))

    return run_available(text.writeStream.foreachBatch(per_batch), checkpoint)


def _lowest(rows: DataFrame) -> DataFrame:
    """The row with the lowest offset of each body."""
    best = F.min_by(F.struct(*OUTPUT_COLUMNS), F.struct("offset", "partition")).alias("row")
    return rows.groupBy("body").agg(best).select("body", "row.*")


def read_deduped(spark: SparkSession, out_path: str) -> DataFrame:
    """One row of each body.  Only bodies that several batches wrote are compared; all others are read as they are."""
    rows = spark.read.parquet(out_path).withColumn("body", F.unhex("body"))
    path = new_run_dir(spark, "repeated_bodies")
    rows.groupBy("body").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("body").write.parquet(path)
    repeated = spark.read.parquet(path)  # stored, so that Spark knows how few they are
    once = rows.join(repeated, "body", "left_anti").select(*OUTPUT_COLUMNS)
    return once.unionByName(_lowest(rows.join(repeated, "body", "left_semi")).select(*OUTPUT_COLUMNS))
