"""URL filtering with a cascade of Bloom filters.

A Bloom filter over the listed keys also lets some unlisted keys through.  The
keys of a corpus are known, so those false positives are known too: a second
filter encodes them, a third the listed keys that the second lets through, and
so on until nothing is left.  The cascade then answers membership exactly for
every key of the corpus, from a few bits per listed key, without joining the
corpus to the list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartrank.llm.common import store
from chartrank.session import ship_by_value
from chartrank.sources.tables import read_table

ship_by_value(__name__)

LOCAL_KEYS = 3_000_000  # of more keys than this only filter bits pass through the driver, of fewer their hashes
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Level(NamedTuple):
    bits: np.ndarray  # one bit per slot, packed in bytes
    slots: int
    hashes: int


def _mixed(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slots_of(h1: np.ndarray, h2: np.ndarray, depth: int, slots: int, hashes: int) -> np.ndarray:
    """The slots of each key in the filter at ``depth``, one row per key."""
    salt = np.uint64((depth + 1) * 0x9E3779B97F4A7C15 % 2**64)
    a, b = _mixed(h1.astype(np.uint64) + salt), _mixed(h2.astype(np.uint64) + salt) | np.uint64(1)
    return (a[:, None] + b[:, None] * np.arange(hashes, dtype=np.uint64)) % np.uint64(slots)


def passes(level: Level, depth: int, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
    at = slots_of(h1, h2, depth, level.slots, level.hashes)
    return ((level.bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)


def listed(levels: list[Level], h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
    """Exact membership: a key's first failed level tells which side it is on."""
    member = np.zeros(len(h1), dtype=bool)
    left = np.arange(len(h1))
    for depth, level in enumerate(levels):
        left = left[passes(level, depth, h1[left], h2[left])]
        member[left] = depth % 2 == 0
    return member


def _level(h1: np.ndarray, h2: np.ndarray, depth: int, hashes: int) -> Level:
    """One filter over the keys with these hashes."""
    slots = max(8, math.ceil(len(h1) * hashes / math.log(2)))
    bits = np.zeros((slots + 7) // 8 * 8, dtype=np.uint8)
    bits[slots_of(h1, h2, depth, slots, hashes).astype(np.int64)] = 1
    return Level(np.packbits(bits, bitorder="little"), slots, hashes)


def _folded_level(keys: DataFrame, count: int, depth: int, hashes: int) -> Level:
    """As ``_level``, over the ``count`` hashes (h1, h2) in ``keys``: Spark sets the bits, 64 in a word."""
    slots = max(8, math.ceil(count * hashes / math.log(2)))

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = np.unique(slots_of(batch["h1"].to_numpy(), batch["h2"].to_numpy(), depth, slots, hashes))
            words, starts = np.unique(at >> np.uint64(6), return_index=True)
            if len(at):
                bits = np.bitwise_or.reduceat(np.uint64(1) << (at & np.uint64(63)), starts)
                yield pd.DataFrame({"word": words.astype(np.int64), "bits": bits.view(np.int64)})

    words = keys.select("h1", "h2").mapInPandas(fold, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros((slots + 63) // 64, dtype="<i8")
    bits[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return Level(bits.view(np.uint8), slots, hashes)


def _narrowed(levels: list[Level], right: DataFrame, wrong: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add levels until both sides are small enough for the driver; each about halves one of them."""
    right, wrong = store(right.select("h1", "h2"), "right"), store(wrong.select("h1", "h2"), "wrong")
    left = wrong.count()
    while left and max(left, right.count()) > LOCAL_KEYS:
        depth = len(levels)
        levels.append(_folded_level(wrong, left, depth, 1))
        right, wrong = wrong, store(right.where(_passes(levels[-1], depth)), "wrong")
        left = wrong.count()
    return right, wrong


def build_cascade(universe: DataFrame, keys: DataFrame, universe_size: int) -> list[Level]:
    """Filters that separate the listed ``keys`` from the rest of ``universe``.

    Both hold a string column ``key``; ``universe`` may repeat keys.  The first
    filter is sized to let through about as many unlisted keys as there are
    listed ones, so what the further levels are made of is as bounded as the
    list, whatever the size of the universe.  The filters go to every task: they take
    about a fifth of a byte for each listed key and each halving of the universe down to the list's
    size.  An empty list gives an empty cascade, which lists nothing.
    """
    keys = keys.where("key is not null").distinct().select("key", *key_hashes(F.col("key")))
    if not (count := keys.count()):
        return []
    hashes_of = lambda df: tuple(df.select("h1", "h2").toPandas().to_numpy(dtype=np.int64).T.copy())
    rate = min(0.5, max(2.0**-40, count * math.sqrt(0.5) / max(universe_size, 1)))
    hashes = math.ceil(-math.log2(rate))
    large = count > LOCAL_KEYS
    right = keys if large else hashes_of(keys)
    levels = [_folded_level(keys, count, 0, hashes) if large else _level(*right, 0, hashes)]
    passed = universe.select("key", *key_hashes(F.col("key"))).where(_passes(levels[0], 0)).distinct()
    wrong = passed.join(keys.select("key"), "key", "left_anti")
    if large:
        right, wrong = _narrowed(levels, keys, wrong)
        # Without wrong keys there is nothing left to encode, however many right ones there are.
        right = hashes_of(right if wrong.count() else right.limit(0))
    wrong = hashes_of(wrong)
    while len(wrong[0]):
        depth = len(levels)
        levels.append(_level(*wrong, depth, 1))
        # The keys just encoded are on the right side now; those of the other side that pass are wrong.
        through = passes(levels[-1], depth, *right)
        right, wrong = wrong, (right[0][through], right[1][through])
    return levels


def key_hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(key).alias("h1"), F.xxhash64(F.lit("second"), key).alias("h2")


def _passes(level: Level, depth: int) -> Column:
    @F.pandas_udf("boolean")
    def passes_udf(h1: pd.Series, h2: pd.Series) -> pd.Series:
        return pd.Series(passes(level, depth, h1.to_numpy(), h2.to_numpy()))

    return passes_udf("h1", "h2")


def _first_listed(levels: list[Level], keys: Column) -> Column:
    """0-based place of the first listed key of each array; null if none is listed."""

    @F.pandas_udf("int")
    def first_udf(h1: pd.Series, h2: pd.Series) -> pd.Series:
        sizes = h1.map(len).to_numpy(dtype=np.int64)
        if not sizes.sum():
            return pd.Series([None] * len(h1), dtype="Int32")
        member = listed(levels, np.concatenate(h1.to_list()).astype(np.int64), np.concatenate(h2.to_list()).astype(np.int64))
        row = np.repeat(np.arange(len(sizes)), sizes)[member]
        place = (np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes))[member]
        rows, first = np.unique(row, return_index=True)
        found = pd.Series([None] * len(h1), dtype="Int32")
        found.iloc[rows] = place[first]
        return found

    return first_udf(F.transform(keys, lambda k: key_hashes(k)[0]), F.transform(keys, lambda k: key_hashes(k)[1]))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to ``pages``.

    ``rules`` has host, path and verdict (``allow`` or ``block``).  A rule fits
    its host and every subdomain, if the path starts with the rule's path.  The
    longest fitting rule decides, and of equally long ones the one with the
    longer host.  A URL that no rule fits is on neither list: its rule is null
    and its verdict is ``default``.  Null URLs and those without ``://`` are
    such URLs.  Columns of ``pages`` named like the added ones are replaced.
    """
    host, path = url_parts(F.col(url))
    pages = pages.withColumns({"host": host, "path": path})
    shape = rules.select(
        F.collect_set(F.size(F.split("host", r"\."))).alias("labels"), F.collect_set(F.length("path")).alias("lengths")
    ).first()
    # A URL's keys: as many last labels of its host, and first characters of its path, as any rule has.
    labels = F.split("host", r"\.")
    hosts = F.array_compact(F.array(*(
        F.when(F.size(labels) >= n, F.array_join(F.slice(labels, -n, n), ".")) for n in sorted(shape["labels"], reverse=True)
    ))) if shape["labels"] else F.array().cast("array<string>")
    paths = F.array_compact(F.array(*(
        F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sorted(shape["lengths"], reverse=True)
    ))) if shape["lengths"] else F.array().cast("array<string>")
    pairs = F.flatten(F.transform(hosts, lambda h: F.transform(
        paths, lambda p: F.struct((-F.length(h) - F.length(p)).alias("o"), (-F.length(h)).alias("t"), F.concat(h, p).alias("key")))))
    keys = F.transform(F.array_sort(pairs), lambda x: x["key"])

    universe = pages.select(F.explode(keys).alias("key"))
    size = universe.agg(F.approx_count_distinct("key")).first()[0]
    lists = {v: build_cascade(universe, rules.where(F.col("verdict") == v).select(F.concat("host", "path").alias("key")), size)
             for v in ("allow", "block")}
    judged = pages.withColumn("__keys", keys)
    judged = judged.withColumns({f"__{v}": _first_listed(levels, F.col("__keys")) for v, levels in lists.items()})
    at = F.least("__allow", "__block")  # the keys run from the longest to the shortest
    return judged.withColumns({
        "rule": F.get("__keys", at),
        "verdict": F.when(at.isNull(), default).when(F.col("__block") == at, "block").otherwise("allow"),
    }).drop("__keys", "__allow", "__block")


#: Crawl rules: commercial hosts are allowed, but not the English pages of example.com outside www; Spanish and French pages under net are blocked.
CRAWL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def crawl_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the crawl rules on every page's URL."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
