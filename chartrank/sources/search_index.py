"""Search-index export in bulk format.

Each document becomes an action line carrying its id and a document line.
Ids are deterministic, so re-indexing replaces documents instead of adding
copies.  Delivery to a live index goes through a caller-supplied sender that
runs inside the tasks and returns the documents it failed to index; those are
written to a failures table instead of being ignored.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartrank.session import ship_by_value

ship_by_value(__name__)

# Names of the search indexes that documents go to, unless a caller gives others.
PREDICTION_INDEX = "chart-predictions"
RAW_EVENT_INDEX = "chart-events"

# Sender: receives (doc_id, bulk_lines) pairs and returns (doc_id, error) for failures.
Sender = Callable[[list[tuple[str, str]]], Iterable[tuple[str, str]]]


def bulk_lines(docs: DataFrame, index: str) -> DataFrame:
    """One text value per document: the action line and the document line.

    Line breaks in a JSON document can only stand between its tokens, so they
    become spaces to keep the document on its line.
    """
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col("doc_id").alias("_id")).alias("index")))
    return docs.select("doc_id", F.concat(action, F.lit("\n"), F.translate("document", "\r\n", "  ")).alias("value"))


def _deliver(batches: Iterator[pd.DataFrame], sender: Sender) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        failed = list(sender(list(zip(pdf["doc_id"].tolist(), pdf["value"].tolist()))))
        yield pd.DataFrame(failed, columns=["doc_id", "error"])


def export(docs: DataFrame, out_dir: str, index: str, sender: Sender | None = None) -> DataFrame:
    """Write bulk files under ``out_dir/bulk``; deliver with ``sender`` when given.

    The files are gzip text, which the index takes as it is with ``Content-Encoding: gzip``.

    Returns the failures table (doc_id, error), written under ``out_dir/failures``.
    """
    lines = bulk_lines(docs, index)
    lines.select("value").write.mode("overwrite").text(os.path.join(out_dir, "bulk"), compression="gzip")
    spark = docs.sparkSession
    if sender is None:
        failures = spark.createDataFrame([], "doc_id STRING, error STRING")
    else:
        failures = lines.mapInPandas(lambda it: _deliver(it, sender), "doc_id STRING, error STRING")
    failures.write.mode("overwrite").parquet(os.path.join(out_dir, "failures"))
    return spark.read.parquet(os.path.join(out_dir, "failures"))
