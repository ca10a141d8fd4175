"""Ranked lexical search by the NRA algorithm (no random access).

Documents are searched in shards.  Within a shard every query term has a list of
its documents, sorted by impact.  The lists are read in step, a growing stretch
at a time.  What has been read of a document bounds its score from below; what
its other terms can still add, at most the impacts that the lists have come
down to, bounds it from above.  Reading ends when no other document can reach
the best ones and all of their scores are exact.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from chartrank.session import ship_by_value
from chartrank.sources.tables import read_table

ship_by_value(__name__)

BEST = 10
SHARD_POSTINGS = 2_000_000
BLOCK_CHARS = 8_000_000  # of queries that are searched together
_FIRST_READ = 256  # entries of each list

#: ASCII letters and digits and all characters beyond ASCII make terms; A-Z count as a-z.
_TO_TERMS = bytes((i + 32 if 65 <= i <= 90 else i if i >= 128 or chr(i).isalnum() else 32) for i in range(256))


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TO_TERMS).split()


class Statistics:
    """What scores need to know about all documents."""

    def __init__(self, docs: int, length: int, holding: list[int]):
        self.docs, self.length = docs, length
        self.weights = [math.floor(1000 * math.log((2 * docs + 2) / (2 * df + 1))) for df in holding]

    def impact(self, term: int, uses: int, terms: int) -> int:
        """What a document of ``terms`` terms gets for ``uses`` uses of one."""
        norm = 25 + 75 * terms * self.docs // self.length
        return self.weights[term] * (1_000_000_000 * uses // (1000 * uses + 8 * norm))


def collect_statistics(docs: DataFrame, index: dict[bytes, int]) -> Statistics:
    """Count the documents with any term, all their terms, and the documents that hold each term of ``index``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(len(index) + 2, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                terms = terms_of(text.as_py())
                holding[-2:] += (bool(terms), len(terms))
                holding[[index[t] for t in set(terms) if t in index]] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(holding))), pa.array(holding)], ["term", "n"])

    rows = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    counts = dict.fromkeys(range(len(index) + 2), 0) | {r["term"]: r["n"] for r in rows}
    *holding, with_terms, length = (counts[i] for i in sorted(counts))
    return Statistics(with_terms, length, holding)


def best_of(lists: list[tuple[np.ndarray, np.ndarray]], docs: int, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents among the first ``docs`` that may be among the ``k`` best, ties included, with their exact scores.

    ``lists`` holds for each term its documents and their impacts, highest
    first.  Only scores of at least ``floor`` (above 0) count.
    """
    lower = np.zeros(docs, dtype=np.int64)
    read, upto = 0, _FIRST_READ
    longest = max((len(impacts) for _, impacts in lists), default=0)
    while True:
        for holding, impacts in lists:
            lower[holding[read:upto]] += impacts[read:upto]
        # What the next entry of each list has at most, and so any document not yet read there.
        heads = [int(impacts[upto]) if upto < len(impacts) else 0 for _, impacts in lists]
        bar = max(floor, int(np.partition(lower, -k)[-k]) if docs >= k else 0)
        rest = sum(heads)
        if not rest or rest < bar:  # no document can enter that has not been read at all
            upper = lower + rest
            for (holding, _), head in zip(lists, heads):
                if head:
                    upper[holding[:upto]] -= head
            open_ones = np.flatnonzero((upper >= bar) & (lower > 0))
            if (upper[open_ones] == lower[open_ones]).all():
                return open_ones, lower[open_ones]
        read, upto = upto, min(4 * upto, max(longest, upto + 1))


def search(queries: DataFrame, docs: DataFrame, best: int = BEST, shard_postings: int = SHARD_POSTINGS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``best`` highest-scoring ``docs`` (doc_id, text) for each of the ``queries`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, only for scores above 0 and
    with equal scores in the order of doc_id, null first.  A query's score sums over its terms, repeats
    included.  Null texts have no terms.  Rows that repeat an item_id are one query with all their terms;
    rows that repeat a doc_id are documents of their own.  Many queries are searched in blocks of about ``block_chars``
    characters, each in one pass over the documents.
    """
    size = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // block_chars) or 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [_search_block(queries.where(block == i), docs, best, shard_postings) for i in range(blocks)]
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id", "shard_row")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def _search_block(queries: DataFrame, docs: DataFrame, best: int, shard_postings: int) -> DataFrame:
    items: dict = {}
    for row in queries.select("item_id", "text").collect():  # a block has a bounded size
        items.setdefault(row["item_id"], Counter()).update(terms_of(row["text"]))
    index = {term: i for i, term in enumerate(sorted({t for terms in items.values() for t in terms}))}
    wanted = [(item, [(index[t], n) for t, n in terms.items()]) for item, terms in items.items()]
    statistics = collect_statistics(docs, index)
    shared = docs.sparkSession.sparkContext.broadcast((index, wanted, statistics))
    schema = StructType([queries.schema["item_id"], docs.schema["doc_id"], *StructType.fromDDL("score long, shard_row long")])
    schema = StructType([StructField(f.name, f.dataType, True) for f in schema])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, wanted, statistics = shared.value
        top: list[list[tuple]] = [[] for _ in wanted]  # (-score, id is not null, id, row) for each query, best first
        ids, postings, size, row = [], [array("q") for _ in index], 0, 0

        def search_shard() -> None:
            lists = []
            for entries in postings:
                holding, impacts = np.frombuffer(entries, dtype=np.int64).reshape(-1, 2).T
                order = np.argsort(-impacts, kind="stable")
                lists.append((holding[order], impacts[order]))
            for (_, terms), own in zip(wanted, top):
                floor = -own[best - 1][0] if len(own) >= best else 1
                found, scores = best_of([(lists[t][0], lists[t][1] * n) for t, n in terms if len(lists[t][0])], len(ids), best, floor)
                own += [(-int(s), *ids[i]) for i, s in zip(found, scores)]
                own.sort()
                del own[best:]

        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                terms = terms_of(text)
                for term, uses in Counter(terms).items():
                    if (t := index.get(term)) is not None and (impact := statistics.impact(t, uses, len(terms))) > 0:
                        postings[t].extend((len(ids), impact))
                        size += 1
                ids.append((doc_id is not None, 0 if doc_id is None else doc_id, row))
                row += 1
                if size >= shard_postings:
                    search_shard()
                    ids, postings, size = [], [array("q") for _ in index], 0
        search_shard()
        rows = [(item, d if named else None, -s, r) for (item, _), own in zip(wanted, top) for s, named, d, r in own]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(_arrow(schema))], schema.names)

    return docs.select("doc_id", "text").mapInArrow(rank, schema)


def _arrow(schema: StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def ranked_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search(read_table(spark, tables_dir, "benchmark"), read_table(spark, tables_dir, "documents"))
