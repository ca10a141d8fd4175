"""Positions predicted for snapshots as they stream in.

The models are stored before the stream starts and stay as they are.  Every
accepted message is scored once, written under its batch id and sent to the
search index from there, with an id fixed by partition and offset: a replayed
batch replaces its rows and documents instead of adding copies.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartrank.operators import regression as R
from chartrank.operators.decode import decode_messages
from chartrank.sources import search_index
from chartrank.streaming.ingest import unseen, write_batch
from chartrank.streaming.sources import run_available

LIVE_INDEX = "chart-live-predictions"
SCORE_COLUMNS = ["playlist_id", "seq", "title", "streams", "position", "prediction", "n"]


def start_live_scoring(
    messages: DataFrame, models_path: str, root: str, checkpoint: str,
    index: str = LIVE_INDEX, sender: search_index.Sender | None = None, every: str | None = None,
):
    """Score the stream with the stored models (playlist_id, title and what a prediction needs).

    Scores go to ``root/scores``, bulk documents and those that ``sender``
    failed to index to ``root/delivery``.
    """
    spark = messages.sparkSession
    accepted = decode_messages(messages).where(F.col("reason").isNull())
    scores = os.path.join(root, "scores")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = unseen(batch.persist(), scores, batch_id).withColumn("seq", F.col("offset"))
        scored = rows.join(spark.read.parquet(models_path), ["playlist_id", "title"], "left").withColumns({
            "prediction": R.predict(F.col("streams")), "n": F.col("m_n")})
        write_batch(scored.select(*SCORE_COLUMNS, "partition", "offset"), scores, batch_id)
        stored = spark.read.parquet(os.path.join(scores, f"batch_id={batch_id}"))
        documents = stored.select(
            F.concat_ws("-", "partition", "offset").alias("doc_id"), F.to_json(F.struct(*SCORE_COLUMNS)).alias("document"))
        search_index.export(documents, os.path.join(root, "delivery", f"batch_id={batch_id}"), index, sender)
        batch.unpersist()

    return run_available(accepted.writeStream.foreachBatch(per_batch), checkpoint, every)


def read_scores(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "scores")).select(*SCORE_COLUMNS)


# DuckDB statement of the final scores; expects a view of the imported legacy_history
# and the topic's decoded history before it.
LIVE_SCORES_SQL = """
, g AS (
  SELECT playlist_id, title, count(*) AS n, sum(streams::HUGEINT) AS sx, sum(position::HUGEINT) AS sy,
         sum(streams::HUGEINT * streams) AS sxx, sum(streams::HUGEINT * position) AS sxy
  FROM legacy_history WHERE title IS NOT NULL AND position IS NOT NULL AND streams IS NOT NULL GROUP BY 1, 2
), m AS (
  SELECT *, CASE WHEN n * sxx = sx * sx THEN 0.0 ELSE (n * sxy - sx * sy)::DOUBLE / (n * sxx - sx * sx)::DOUBLE END AS slope FROM g
)
SELECT h.playlist_id, h.seq, h.title, h.streams, h.position,
       (m.sy::DOUBLE + m.slope * (m.n * h.streams::HUGEINT - m.sx)::DOUBLE) / m.n AS prediction, m.n
FROM history h LEFT JOIN m ON m.playlist_id = h.playlist_id AND m.title = h.title
"""
