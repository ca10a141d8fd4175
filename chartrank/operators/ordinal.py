"""Dense row numbers that do not funnel a large partition into one task.

A window ``row_number()`` puts each window partition into a single task, and a
window with no partition puts everything there.  Here the rows are instead
range-partitioned on the ordering (Spark samples the bounds, so one heavy key
is spread over many tasks), each row takes its position inside its range
partition, and a table with one row per range partition supplies the offsets.
That table's size is bounded by the partition count, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartrank.session import work_root

_LOCAL_BITS = 33  # monotonically_increasing_id = partition index << 33 | position in partition


def global_row_number(df: DataFrame, order: list[Column | str], name: str) -> DataFrame:
    """Add ``name`` = 1-based position of each row in the total ``order`` (ties must not occur)."""
    spark = df.sparkSession
    work_root(spark)
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("__mid", F.monotonically_increasing_id())
    )
    # Reliable checkpoint: both uses below must see the same partition contents,
    # also when a task is re-run on another executor.
    ranged = ranged.checkpoint(eager=True)
    pid = F.shiftright(F.col("__mid"), _LOCAL_BITS)
    counts = ranged.groupBy(pid.alias("__pid")).agg(F.count(F.lit(1)).alias("__cnt"))
    offsets = counts.select(
        "__pid",
        (F.sum("__cnt").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    ).fillna(0, subset=["__off"])
    local = F.col("__mid") - F.shiftleft(F.col("__pid"), _LOCAL_BITS)
    return (
        ranged.join(F.broadcast(offsets), pid == F.col("__pid"))
        .withColumn(name, F.col("__off") + local + 1)
        .drop("__mid", "__pid", "__off")
    )


def row_number_within(df: DataFrame, keys: list[str], order: list[Column | str], name: str) -> DataFrame:
    """Add ``name`` = 1-based position of each row within its ``keys`` group in ``order``."""
    numbered = global_row_number(df, [*keys, *order], "__g")
    first = numbered.groupBy(*keys).agg(F.min("__g").alias("__first"))
    cond = [numbered[k].eqNullSafe(first[k]) for k in keys]
    joined = numbered.join(first, cond).select(numbered["*"], first["__first"])
    return joined.withColumn(name, F.col("__g") - F.col("__first") + 1).drop("__g", "__first")
