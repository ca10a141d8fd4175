"""Exact lower quantiles per group without holding a group's values in memory.

``percentile_disc`` keeps every value of a group in one aggregation buffer.
Here a bounded-memory sketch (``percentile_approx``, rank error n/accuracy)
first brackets the target rank of each group; a second pass counts the rows
below the bracket and the rows inside it per distinct value.  Only the values
inside the bracket (about 4n/accuracy of them) are ordered, so the answer is
exact while no task holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lower_quantile(df: DataFrame, keys: list[str], value: str, p: float, name: str, accuracy: int = 10_000) -> DataFrame:
    """Per group: ``rows`` and ``name`` = the value at rank ceil(p * rows) in ascending order."""
    eps = 2.0 / accuracy
    lo_p, hi_p = max(p - eps, 0.0), min(p + eps, 1.0)
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(value, [lo_p, hi_p], accuracy).alias("__b"),
        F.min(value).alias("__min"),
        F.max(value).alias("__max"),
    )
    stats = stats.select(
        *keys,
        "rows",
        F.when(F.lit(lo_p) <= 0, F.col("__min")).otherwise(F.col("__b")[0]).alias("__lo"),
        F.when(F.lit(hi_p) >= 1, F.col("__max")).otherwise(F.col("__b")[1]).alias("__hi"),
        F.ceil(F.lit(p) * F.col("rows")).cast("long").alias("__target"),
    )
    joined = df.select(*keys, value).join(stats, keys)
    # Rows below the bracket collapse into one NULL bucket; rows above it are dropped.
    bucket = F.when(F.col(value) < F.col("__lo"), F.lit(None)).otherwise(F.col(value))
    counts = (
        joined.where(F.col(value) <= F.col("__hi"))
        .groupBy(*keys, "rows", "__target", bucket.alias("__v"))
        .agg(F.count(F.lit(1)).alias("__k"))
    )
    w = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("__v")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("__cum", F.sum("__k").over(w))
    hit = ranked.where(F.col("__v").isNotNull() & (F.col("__cum") >= F.col("__target")))
    return hit.groupBy(*keys, "rows").agg(F.min("__v").alias(name))
