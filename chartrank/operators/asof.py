"""As-of joins: each row with the latest one of its key from before, even for very busy keys.

Both sides are put in one order of key and time and cut into ranges, so that a
key with a third of all rows is spread over many tasks.  Within a range a
window finds the latest row before; the latest of the ranges before it is
carried in from a table with one row for each range that a key spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartrank.session import work_root


def latest_before(rows: DataFrame, events: DataFrame, key: str, time: str, event_time: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``, the event with the latest ``event_time`` at or before ``time`` and the same ``key``, as a struct.

    Of events at one time the one with the largest ``order`` columns counts.  The
    struct holds ``event_time`` and those columns; it is null without an event,
    and for a null key or time.  No row is dropped or repeated.
    """
    work_root(rows.sparkSession)
    value = F.struct(event_time, *order)
    timed = events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull())
    known = timed.select(F.col(key).alias("k"), F.col(event_time).alias("t"), F.lit(0).alias("side"), value.alias("event"), F.lit(None).alias("row"))
    asked = rows.select(F.col(key).alias("k"), F.col(time).alias("t"), F.lit(1).alias("side"), F.lit(None).alias("event"), F.struct(*rows.columns).alias("row"))
    ranged = known.union(asked).repartitionByRange("k", "t", "side").withColumn("part", F.spark_partition_id()).checkpoint()

    ends = ranged.where("side = 0").groupBy("k", "part").agg(F.max("event").alias("last"))
    spans = ranged.where("k is not null").groupBy("k").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    parts = spans.select("k", F.explode(F.sequence("low", "high")).alias("part")).join(ends, ["k", "part"], "left")
    earlier = Window.partitionBy("k").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("k", "part", F.max("last").over(earlier).alias("carried"))

    so_far = Window.partitionBy("k", "part").orderBy("t", "side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = ranged.withColumn("near", F.max("event").over(so_far)).where("side = 1")
    found = found.join(F.broadcast(carried), ["k", "part"], "left")
    event: Column = F.when(F.col("t").isNotNull(), F.coalesce("near", "carried"))
    return found.select("row.*", event.alias(name))
