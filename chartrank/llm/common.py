"""Helpers shared by the corpus operators: stored intermediates, hash-based
folds, skew-free deduplication and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartrank.session import new_run_dir, ship_by_value

ship_by_value(__name__)

_stored: list[str] = []


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared working folder and read it back.

    The stored rows survive lost executors and are computed once, however
    often they are used.  ``drop_stored`` removes what this process stored.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    _stored.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_stored(spark) -> None:
    """Remove every intermediate that ``store`` wrote in this process.

    Call it once the results that were built on them have been written.
    """
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    while _stored:
        path = jvm.org.apache.hadoop.fs.Path(_stored.pop())
        path.getFileSystem(conf).delete(path, True)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the held-out fold: crc32 of its id as text, modulo ``folds``.

    A null id counts as fold 0.
    """
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds)), F.lit(0)) == fold


def map_texts(docs: DataFrame, compute: Callable[[list], dict], added: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and those that ``compute`` makes from each whole text.

    ``compute`` takes a list of texts, nulls included, and returns a list for
    each column of the schema ``added``, whose names ``keep`` may not hold.
    Other columns pass through untouched, whatever their type.
    """
    schema = StructType([docs.schema[c] for c in keep] + StructType.fromDDL(added).fields)
    names = StructType.fromDDL(added).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                made = compute(part.column(part.num_columns - 1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in range(len(keep))] + [pa.array(made[n]) for n in names], [*keep, *names])

    return docs.select(*keep, F.col("text").alias("__text")).mapInArrow(run, schema)


def sampled_texts(docs: DataFrame, ids: DataFrame, rows: int) -> pd.DataFrame:
    """Texts of at most ``rows`` of the ``ids`` (doc_id and labels), chosen by the hash of the id, on the driver.

    Only ids are sorted; the few chosen ones then filter the documents.  Null
    ids and texts take no part.
    """
    chosen = ids.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), *ids.columns).limit(rows)
    texts = docs.select("doc_id", "text").where("text is not null")
    return texts.join(F.broadcast(chosen), "doc_id").drop("doc_id").toPandas().sort_values("text", ignore_index=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of an undirected graph with the smallest vertex it reaches.

    ``edges`` holds two columns, ``a`` and ``b``, of one orderable type.  Returns
    (vertex, component), without the vertices that are smallest themselves.
    Alternates large-star and small-star contractions: each links the
    neighbours of a vertex to their smallest member, so the graph turns into
    stars in a number of passes logarithmic in its size.  Minima are
    aggregated before they are joined back, so a vertex with very many
    neighbours never gathers them in one task.  They grow with the graph, so
    the joins are never left to a broadcast, which gathers them on the driver.
    """

    def smallest(arcs: DataFrame) -> DataFrame:
        return arcs.groupBy("a").agg(F.min("b").alias("m"))

    def signature(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = store(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = signature(links)
    while before[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Large star: larger neighbours of a vertex link to the smallest of its neighbourhood.
        low = smallest(both).select("a", F.least("a", "m").alias("m")).hint("merge")
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Small star: a vertex and its smaller neighbours link to the smallest of them.
        low = smallest(large).hint("merge")
        small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = store(small.where("a <> b").distinct(), "links")
        after = signature(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
