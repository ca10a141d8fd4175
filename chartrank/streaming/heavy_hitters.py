"""Most frequent titles of the stream with a fixed-size summary.

A Misra-Gries summary of at most ``K`` counters is kept as a small table
written per micro-batch.  Each batch is counted exactly per title by Spark,
reduced to ``K`` counters, and merged with the previous summary: counters are
added and the (K+1)-th largest value is subtracted from all, dropping those
that reach zero.  The total subtracted so far, D, never exceeds N/(K+1) for N
titles seen, and every title's true count lies in [counter, counter + D].
Reporting counter + D therefore never underestimates and overestimates by at
most N/(K+1).  State size depends on K only, not on the number of titles.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartrank.operators.decode import decode_messages
from chartrank.session import path_status
from chartrank.streaming.ingest import unseen, write_batch
from chartrank.streaming.sources import run_available

# Counters kept; the overestimate is at most N / (K + 1), below 0.0005 N.
K = 2000
# Titles reported: estimated share of all accepted messages at least this.
REPORT_SHARE = 0.001


def reduce_summary(counts: DataFrame, k: int = K) -> tuple[DataFrame, int, DataFrame]:
    """Keep the k largest counters minus the (k+1)-th largest value.

    Returns the summary rows (title, cnt), the amount subtracted and the cached
    top-k frame (to release after use).  Only the k+1 largest counters are
    ordered (a bounded top-k), never all titles.
    """
    top = counts.orderBy(F.desc("cnt"), F.asc("title")).limit(k + 1)
    w = Window.orderBy(F.desc("cnt"), F.asc("title"))
    top = top.withColumn("__r", F.row_number().over(w)).persist()
    cut_row = top.where(F.col("__r") == k + 1).select("cnt").first()
    cut = int(cut_row[0]) if cut_row else 0
    kept = top.where(F.col("__r") <= k).select("title", (F.col("cnt") - F.lit(cut)).alias("cnt")).where(F.col("cnt") > 0)
    return kept, cut, top


def _summary(state_path: str) -> str:
    return os.path.join(state_path, "summary")


def _meta(state_path: str) -> str:
    return os.path.join(state_path, "meta")


def start_heavy_hitters(messages: DataFrame, state_path: str, checkpoint: str, k: int = K):
    spark = messages.sparkSession
    titles = decode_messages(messages).where(F.col("reason").isNull()).select("partition", "offset", "title")
    seen = os.path.join(state_path, "seen")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = unseen(batch, seen, batch_id).persist()
        write_batch(batch.select("partition", "offset"), seen, batch_id)
        counts = batch.groupBy("title").agg(F.count(F.lit(1)).alias("cnt"))
        prev_rows, prev_n, prev_d = _previous(spark, state_path, batch_id)
        merged = prev_rows.unionByName(counts).groupBy("title").agg(F.sum("cnt").alias("cnt"))
        kept, cut, top = reduce_summary(merged, k)
        batch_n = counts.agg(F.coalesce(F.sum("cnt"), F.lit(0))).first()[0]
        kept.write.mode("overwrite").parquet(os.path.join(_summary(state_path), f"batch_id={batch_id}"))
        spark.createDataFrame([(prev_n + batch_n, prev_d + cut)], "n BIGINT, d BIGINT").write.mode("overwrite").parquet(
            os.path.join(_meta(state_path), f"batch_id={batch_id}")
        )
        top.unpersist()
        batch.unpersist()

    return run_available(titles.writeStream.foreachBatch(per_batch), checkpoint)


def _last_batch(spark: SparkSession, state_path: str, before: int | None = None) -> int | None:
    if path_status(spark, _meta(state_path)) is None:
        return None
    meta = spark.read.parquet(_meta(state_path))
    if before is not None:
        meta = meta.where(F.col("batch_id") < before)
    return meta.agg(F.max("batch_id")).first()[0]


def _previous(spark: SparkSession, state_path: str, batch_id: int) -> tuple[DataFrame, int, int]:
    last = _last_batch(spark, state_path, before=batch_id)
    if last is None:
        return spark.createDataFrame([], "title STRING, cnt BIGINT"), 0, 0
    meta = spark.read.parquet(os.path.join(_meta(state_path), f"batch_id={last}")).first()
    rows = spark.read.parquet(os.path.join(_summary(state_path), f"batch_id={last}"))
    return rows.select("title", "cnt"), int(meta["n"]), int(meta["d"])


def report(spark: SparkSession, state_path: str, share: float = REPORT_SHARE) -> DataFrame:
    """Titles whose estimated count (counter + D) is at least ``share`` of N."""
    last = _last_batch(spark, state_path)
    if last is None:
        return spark.createDataFrame([], "title STRING, est_count BIGINT")
    meta = spark.read.parquet(os.path.join(_meta(state_path), f"batch_id={last}")).first()
    n, d = int(meta["n"]), int(meta["d"])
    rows = spark.read.parquet(os.path.join(_summary(state_path), f"batch_id={last}"))
    est = (F.col("cnt") + F.lit(d)).cast("long")
    return rows.select("title", est.alias("est_count")).where(F.col("est_count") >= F.lit(share * n))
