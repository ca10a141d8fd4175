"""Near-duplicate groups by SimHash with deletion-variant signatures.

Fingerprints of 64 bits that differ in at most four are cut into three
segments, so that one segment differs in one bit at most.  Each fingerprint is
indexed under every segment with one bit left out; two such segments are equal
under the variant that leaves their differing bit out.  An equality join on
the variants therefore finds every pair, and the bit distance verifies it.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartrank.llm.common import connected_components, map_texts, store
from chartrank.session import ship_by_value
from chartrank.sources.tables import read_table

ship_by_value(__name__)

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
_CHUNK = 1 << 16  # shingles whose bits are counted at once


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, 0 without words.

    Words are separated by ASCII white space and A-Z is lower-cased.  Texts
    with fewer words than a shingle are one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 32)
    width = min(shingle_words, len(words))
    starts = np.concatenate(([0], gaps + 1))[: len(words) - width + 1].tolist()
    ends = np.concatenate((gaps, [len(joined)]))[width - 1 :].tolist()
    counts = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), _CHUNK):
        hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts[at : at + _CHUNK], ends[at : at + _CHUNK])], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the fingerprint of each whole text, as a signed long ``fp``."""

    def hashed(texts: list[str | None]) -> dict:
        return {"fp": np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).astype(np.int64)}

    return map_texts(docs, hashed, "fp long", ["doc_id"])


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of the distinct fingerprints in ``fp`` that differ in at most ``max_bits`` bits, each pair once."""
    count = max_bits // 2 + 1  # with so many segments, one differs in one bit at most
    bounds = [64 * i // count for i in range(count + 1)]
    segments = list(zip(bounds, bounds[1:]))

    def part(x: Column, low: int, high: int) -> Column:
        return F.shiftrightunsigned(x, low).bitwiseAND(F.lit((1 << (high - low)) - 1)) if high - low < 64 else x

    variants = [
        F.struct(F.lit(bit).alias("bit"), part(F.col("fp"), low, high).bitwiseAND(F.lit(~(1 << (bit - low)) if bit < 63 or low else 2**63 - 1)).alias("rest"))
        for low, high in segments for bit in range(low, high)
    ]
    # Spark estimates the index at the size of ``prints``, though it has 64 rows for each, and would broadcast it.
    index = prints.select("fp", F.inline(F.array(*variants))).hint("merge")
    # A pair can agree in several variants: the first of them reports it.
    differing = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    first = None
    for low, high in segments:
        d = part(differing, low, high)
        at = F.when(d == 0, F.lit(low)).otherwise(low + F.bit_count(d - 1))
        first = F.when(F.bit_count(d) <= 1, at) if first is None else first.when(F.bit_count(d) <= 1, at)
    return index.alias("a").join(
        index.alias("b"),
        (F.col("a.bit") == F.col("b.bit")) & (F.col("a.rest") == F.col("b.rest")) & (F.col("a.fp") < F.col("b.fp"))
        & (F.bit_count(differing) <= max_bits) & (F.col("a.bit") == first),
    ).select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose fingerprints are linked.

    Returns doc_id, fp and component_id, the smallest doc_id that can be reached
    over links of at most ``max_bits`` (1 to 10) differing bits.  Copies share a
    fingerprint, so links are only searched between distinct ones.  Null and
    blank texts have fingerprint 0 and link like any other.  Null ids are
    ignored in the minimum; a group without any id has a null component.

    All tables joined here grow with the documents.  Their files are far smaller
    than their rows, so Spark would broadcast them and fill the driver's memory.
    """
    prints = store(fingerprints(docs, shingle_words), "simhash")
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    labels = connected_components(close_pairs(distinct.select("fp"), max_bits))
    rooted = distinct.join(labels.hint("merge"), distinct["fp"] == labels["vertex"], "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(smallest.hint("merge"), "root").select("fp", "component_id")
    return prints.join(groups.hint("merge"), "fp").select("doc_id", "fp", "component_id")


def keep_one(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, with all its columns.

    Documents without an id come after all others.  Different texts that share
    an id are documents of their own; of rows that repeat id and text one stays.
    """
    number = F.col("doc_id").cast("long")
    row = F.struct(number.isNull().alias("unnamed"), F.coalesce(number, F.lit(0)).alias("id"), F.xxhash64("text").alias("text"))
    docs = docs.withColumn("__row", row)
    groups = near_duplicates(docs.select(F.col("__row").alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("__row")).distinct()
    return docs.join(first.hint("merge"), "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")


def near_duplicate_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
