"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree halves a sample of the vectors at the median of a random projection,
again and again.  All vectors are then filed under their leaf in every tree.  A
query keeps one priority queue for the whole forest: the branches it did not
take wait there by their distance to the splitting plane, and the nearest is
opened next, until enough candidates lie in the opened leaves.  Those are
ranked by their exact inner products.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartrank.llm.common import store
from chartrank.session import ship_by_value
from chartrank.sources.tables import read_table

ship_by_value(__name__)

TREES = 12
LEAVES = 64  # per tree
CANDIDATE_SHARE = 0.8  # of all vectors that a query looks at, repeats across trees included
LEAST_CANDIDATES = 2000
SAMPLE_ROWS = 100_000  # vectors that the trees are fitted on, at most
BLOCK_ROWS = 5000  # vectors of a leaf that one task ranks at a time


class Tree(NamedTuple):
    normals: np.ndarray  # a splitting direction per inner node
    offsets: np.ndarray
    children: np.ndarray  # (left, right) per inner node; leaf number n is stored as -n - 1


def grow_tree(sample: np.ndarray, leaf_rows: int, seed: int) -> Tree:
    """Split ``sample`` at medians of random projections into leaves of ``leaf_rows`` at most.

    Points that no direction separates stay together in one leaf.
    """
    rng = np.random.default_rng(seed)
    normals, offsets, children, leaves = [], [], [], 0
    todo = [(np.arange(len(sample)), None)]
    while todo:
        rows, parent = todo.pop()
        name = None
        if len(rows) > leaf_rows:
            for _ in range(3):
                normal = rng.standard_normal(sample.shape[1])
                along = sample[rows] @ normal
                offset = np.median(along)
                right = along > offset
                if right.any() and not right.all():
                    name = len(normals)
                    normals.append(normal)
                    offsets.append(offset)
                    children.append([0, 0])
                    todo += [(rows[~right], (name, 0)), (rows[right], (name, 1))]
                    break
        if name is None:
            leaves += 1
            name = -leaves
        if parent:
            children[parent[0]][parent[1]] = name
    return Tree(np.array(normals).reshape(-1, sample.shape[1]), np.array(offsets), np.array(children, dtype=np.int64).reshape(-1, 2))


def leaf_of(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """The leaf number of each vector."""
    at = np.zeros(len(vectors), dtype=np.int64) - (len(tree.offsets) == 0)
    while (inner := np.flatnonzero(at >= 0)).size:
        node = at[inner]
        right = np.einsum("ij,ij->i", vectors[inner], tree.normals[node]) > tree.offsets[node]
        at[inner] = tree.children[node, right.astype(np.int64)]
    return -at - 1


def open_leaves(forest: list[Tree], sizes: dict[tuple[int, int], int], query: np.ndarray, candidates: int) -> list[tuple[int, int]]:
    """The (tree, leaf) pairs that a query opens, nearest first, until they hold ``candidates`` vectors."""
    margins = [tree.normals @ query - tree.offsets for tree in forest]
    queue = [(-math.inf, t, -1 if not len(tree.offsets) else 0) for t, tree in enumerate(forest)]
    opened, found = [], 0
    while queue and found < candidates:
        far, t, node = heapq.heappop(queue)
        while node >= 0:
            margin = margins[t][node]
            near = int(margin > 0)
            heapq.heappush(queue, (max(far, abs(margin)), t, int(forest[t].children[node, 1 - near])))
            node = int(forest[t].children[node, near])
        if count := sizes.get((t, -node - 1), 0):
            opened.append((t, -node - 1))
            found += count
    return opened


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the vectors that can be compared.

    Null ids, null, empty and all-zero vectors, and those with null or
    non-finite components are left out.
    """
    values = F.col("embedding")
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.select("vec_id", values.cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.forall("embedding", sound) & F.exists("embedding", lambda x: x != 0))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = TREES,
    candidate_share: float = CANDIDATE_SHARE, sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """The ``k`` vectors with the largest inner products for every query vector, without itself.

    Both tables have vec_id and embedding, of one length; other columns are
    ignored.  Returns query_id, rank (from 1), vec_id and score, nearest first
    and ties by smaller vec_id; all vectors if there are fewer.  Equal vectors
    are filed and searched once and keep their ``k + 1`` smallest ids, which is
    all that a result can hold of them.  Vectors of different lengths are
    brought to one length by an extra component, so that the largest inner
    product is the smallest angle.  Rows that repeat an id and vector count once.

    ``candidate_share`` trades work for recall.  The default finds over nine in
    ten of the true neighbours even among vectors without any clusters, whose
    neighbours are spread over many leaves; clustered ones need far less.
    """
    spark = vectors.sparkSession
    same = Window.partitionBy("embedding").orderBy("vec_id")
    filed = usable_vectors(vectors).withColumn("n", F.dense_rank().over(same)).where(F.col("n") <= k + 1)
    filed = store(filed.groupBy("embedding").agg(F.array_sort(F.collect_set("vec_id")).alias("ids")).withColumn(
        "vec", F.monotonically_increasing_id()), "vectors")
    asked = store(usable_vectors(queries).distinct(), "queries")
    search = store(asked.select("embedding").distinct().withColumn("query", F.monotonically_increasing_id()), "queries")

    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    rows, longest = filed.agg(F.count(F.lit(1)), F.max(norm)).first()
    if not rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    share = min(1.0, sample_rows / rows)
    sampled = filed.where(F.pmod(F.xxhash64("vec"), F.lit(1_000_000)) < int(share * 950_000) if share < 1 else F.lit(True))
    base = np.stack(sampled.select("embedding").toPandas()["embedding"].to_numpy()).astype(np.float64)

    def level(x: np.ndarray) -> np.ndarray:
        """Bring the filed vectors to one length."""
        return np.column_stack([x, np.sqrt(np.maximum(longest**2 - (x**2).sum(axis=1), 0.0))])

    leaf_rows = max(8, -(-len(base) // LEAVES))
    candidates = max(LEAST_CANDIDATES, round(candidate_share * rows))
    forest = [grow_tree(level(base), leaf_rows, seed) for seed in range(trees)]

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = level(np.stack(batch["embedding"].to_numpy()))
            for t, tree in enumerate(forest):
                yield pd.DataFrame({"tree": t, "leaf": leaf_of(tree, x), "vec": batch["vec"], "embedding": batch["embedding"]})

    leaves = store(filed.mapInPandas(file, "tree int, leaf long, vec long, embedding array<double>"), "leaves")
    # One row per leaf, of which the sample bounds the number.
    sizes = {(r["tree"], r["leaf"]): r["count"] for r in leaves.groupBy("tree", "leaf").count().collect()}

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                found = [
                    (t, leaf, block, q, x)
                    for q, x in zip(part["query"], part["embedding"])
                    for t, leaf in open_leaves(forest, sizes, np.append(x, 0.0), candidates)
                    for block in range(-(-sizes[t, leaf] // BLOCK_ROWS))
                ]
                yield pd.DataFrame(found, columns=["tree", "leaf", "block", "query", "embedding"])

    visits = search.mapInPandas(visit, "tree int, leaf long, block long, query long, embedding array<double>")
    sizes_rows = leaves.withColumn("block", F.lit(0).cast("long"))
    large = {key: -(-n // BLOCK_ROWS) for key, n in sizes.items() if n > BLOCK_ROWS}
    if large:  # leaves of vectors that no plane separates well
        blocks = spark.createDataFrame([(t, leaf, n) for (t, leaf), n in large.items()], "tree int, leaf long, blocks long")
        sizes_rows = leaves.join(blocks, ["tree", "leaf"], "left").withColumn(
            "block", F.pmod(F.xxhash64("vec"), F.coalesce("blocks", F.lit(1)))).drop("blocks")

    def rank(key: tuple, mine: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        """The best of one leaf for each query that opened it."""
        if mine.empty or theirs.empty:
            return pd.DataFrame({"query": [], "vec": [], "score": []}).astype({"query": "int64", "vec": "int64"})
        x, names = np.stack(mine["embedding"].to_numpy()), mine["vec"].to_numpy()
        parts = []
        for at in range(0, len(theirs), 1000):
            part = theirs.iloc[at : at + 1000]
            scores = np.stack(part["embedding"].to_numpy()) @ x.T
            keep = scores >= np.partition(scores, -(k + 1), axis=1)[:, [-(k + 1)]] if len(x) > k + 1 else np.ones_like(scores, dtype=bool)
            q, v = np.nonzero(keep)
            parts.append(pd.DataFrame({"query": part["query"].to_numpy()[q], "vec": names[v], "score": scores[q, v]}))
        return pd.concat(parts)

    group = ["tree", "leaf", "block"]
    found = sizes_rows.groupBy(*group).cogroup(visits.groupBy(*group)).applyInPandas(rank, "query long, vec long, score double")
    found = found.groupBy("query", "vec").agg(F.max("score").alias("score"))

    # Equal vectors share their neighbours: expand the ids on both sides, then drop the query's own.
    best = found.withColumn("n", F.rank().over(Window.partitionBy("query").orderBy(F.desc("score")))).where(F.col("n") <= k + 1)
    best = best.join(filed.select("vec", "ids"), "vec").select("query", F.explode("ids").alias("vec_id"), "score")
    order = [F.desc("score"), F.asc("vec_id")]
    best = best.withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("n") <= k + 1)
    lists = best.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("n", "vec_id", "score"))).alias("found"))
    lists = lists.join(search, "query").select("embedding", "found")
    own = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    out = asked.withColumnRenamed("vec_id", "query_id").join(lists, "embedding").select("query_id", F.posexplode(own).alias("i", "hit"))
    return out.select("query_id", (F.col("i") + 1).alias("rank"), "hit.vec_id", "hit.score")


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
