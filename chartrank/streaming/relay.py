"""Relay of incoming JSON records to the topic, dropping the ``@version`` field.

Records whose body is not one JSON object are not forwarded; each micro-batch
records how many it dropped.  Everything else in a record passes as it was
written, repeated keys and numbers of any length included: records without the
field are forwarded as they are, and it is cut out of the text of the others.
"""

from __future__ import annotations

import json
import os
from json.decoder import scanstring

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartrank.operators.decode import is_one_object, parsed_body
from chartrank.session import ship_by_value
from chartrank.sources.topic import TOPIC, publish
from chartrank.streaming.ingest import unseen
from chartrank.streaming.sources import run_available

ship_by_value(__name__)

# Fields the relay removes from every record (top level only).
DROPPED_FIELDS = ["@version"]


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


_SPACE = " \t\r\n"


def cut_fields(text: str | None, dropped: list[str]) -> str | None:
    """The text of a JSON object without its ``dropped`` top-level fields; None if it is not one JSON object."""
    if text is None:
        return None
    body, kept = text.strip(_SPACE), []
    decoder = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_refuse)
    skip = lambda at: at + len(body[at:]) - len(body[at:].lstrip(_SPACE)) if body[at : at + 1] and body[at] in _SPACE else at
    try:
        if not body.startswith("{") or not isinstance(decoder.decode(body), dict):
            return None
        at = skip(1)
        while body[at] != "}":
            name, end = scanstring(body, at + 1)
            _, end = decoder.raw_decode(body, skip(skip(end) + 1))  # after the colon
            if name not in dropped:
                kept.append(body[at:end])
            at = skip(end)
            at = skip(at + 1) if body[at] == "," else at
    except (ValueError, RecursionError):
        return None
    return "{" + ",".join(kept) + "}"


def forwarded(messages: DataFrame, dropped: list[str] = DROPPED_FIELDS) -> DataFrame:
    """(partition, offset, key, forwarded or NULL when the body is not a JSON object)."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: cut_fields(t, dropped), na_action="ignore")

    text = F.col("value").cast("string")
    staged = messages.select("partition", "offset", "key", text.alias("__t"), parsed_body(text).alias("__p"))
    # A field's name may be written with escapes, so any backslash sends a record to the closer look.
    names = [F.col("__t").contains(name) for name in [*dropped, "\\u"]]
    plain = is_one_object("__p", F.col("__t")) & ~F.greatest(*names)
    staged = staged.withColumn("__plain", F.coalesce(plain, F.lit(False)))
    looked_at = cut(F.when(~F.col("__plain"), F.col("__t")))
    return staged.select("partition", "offset", "key", F.when(F.col("__plain"), F.col("__t")).otherwise(looked_at).alias("forwarded"))


def start_relay(
    messages: DataFrame, topic_path: str, metrics_path: str, checkpoint: str, servers: str | None = None, topic: str = TOPIC
):
    """Forward to ``topic`` on the Kafka ``servers``, or to files under ``topic_path`` if none are given.

    Files hold every record once.  Kafka may get a batch again when the stream
    stops before the batch was committed.
    """
    out = forwarded(messages)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = unseen(batch, os.path.join(metrics_path, "seen"), batch_id).persist()
        batch.select("partition", "offset").write.mode("overwrite").parquet(
            os.path.join(metrics_path, "seen", f"batch_id={batch_id}")
        )
        good = batch.where(F.col("forwarded").isNotNull()).select(
            "partition", "offset", F.col("key").cast("string").alias("key"), F.col("forwarded").alias("value")
        )
        if servers:
            publish(good, servers=servers, topic=topic)
        else:
            good.write.mode("overwrite").json(os.path.join(topic_path, f"batch_id={batch_id}"))
        rejected = batch.where(F.col("forwarded").isNull()).count()
        batch.sparkSession.createDataFrame([(batch_id, rejected)], "batch_id BIGINT, rejected BIGINT").write.mode(
            "overwrite"
        ).parquet(os.path.join(metrics_path, f"batch={batch_id}"))
        batch.unpersist()

    return run_available(out.writeStream.foreachBatch(per_batch), checkpoint)


def read_forwarded(spark: SparkSession, topic_path: str) -> DataFrame:
    return spark.read.schema("partition INT, offset BIGINT, key STRING, value STRING").json(topic_path).select(
        "partition", "offset", F.col("value").alias("forwarded")
    )
