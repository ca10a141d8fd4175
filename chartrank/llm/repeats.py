"""Repeated passages of a corpus, found with suffix arrays over the places that can hold them.

A passage of ``least`` bytes that occurs twice has the same smallest 32-byte
piece, by hash, in both places.  Every text is cut into the neighbourhoods of
its smallest pieces; a repeated passage lies in two neighbourhoods of one piece.
Neighbourhoods whose piece occurs once drop out, and equal ones count as one.
For the others, all neighbourhoods of a piece form an enhanced suffix array.
One stack scan over its common prefixes visits the tree of prefix intervals; an
interval whose occurrences follow different bytes is a maximal repeat, and is
reported with all its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartrank.llm.bloom import make_filters, may_hold, mixed
from chartrank.llm.common import map_texts, store
from chartrank.operators.versioned import null_safe
from chartrank.session import ship_by_value
from chartrank.sources.tables import read_table

ship_by_value(__name__)

LEAST = 200  # bytes of a passage
PIECE = 32  # bytes by which neighbourhoods are grouped
ARRAY_BYTES = 1 << 20  # of one suffix array; the neighbourhoods of a commoner piece are compared window by window
_TOGETHER = 1 << 17  # bytes from which on rare pieces no longer share a suffix array
_PLACE = 20  # bits of a place in a part of a text
_BASE = 0x9E3779B97F4A7C15
_VALUE = mixed(np.arange(1, 257, dtype=np.uint64))
_tables: list[np.ndarray] = []


class Hashes:
    """Hashes of any stretches of ``data``, from one pass over it."""

    def __init__(self, data: bytes):
        n = len(data) + 1
        if not _tables or len(_tables[0]) < n:
            powers = []
            for base in (_BASE, pow(_BASE, -1, 1 << 64)):
                steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
                steps[0] = 1
                powers.append(np.cumprod(steps, dtype=np.uint64))
            _tables[:] = powers
        self.sums = np.zeros(n, dtype=np.uint64)
        np.cumsum(_VALUE[np.frombuffer(data, dtype=np.uint8)] * _tables[0][: n - 1], out=self.sums[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * _tables[1][start] + (end - start).astype(np.uint64))


def neighbourhoods(data: bytes, least: int) -> tuple[np.ndarray, ...]:
    """start, length, piece and content (hashes) of each neighbourhood in a text.

    Each is the stretch under all windows of ``least`` bytes whose smallest
    piece, the first of equal ones, lies at one place.
    """
    found: list[tuple] = []
    span = least - PIECE + 1  # pieces in a window
    step = (1 << _PLACE) - least
    for at in range(0, len(data) - least + 1, step):
        part = data[at : at + step + least - 1]
        hashes, places = Hashes(part), np.arange(len(part) - PIECE + 1)
        pieces = hashes.between(places, places + PIECE)
        lowest = (pieces >> np.uint64(_PLACE) << np.uint64(_PLACE)) | places.astype(np.uint64)
        width = 1
        while 2 * width <= span:
            lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
        if rest := span - width:
            lowest = np.minimum(lowest[:-rest], lowest[rest:])
        start = np.flatnonzero(np.concatenate(([True], lowest[1:] != lowest[:-1])))
        end = np.append(start[1:], len(lowest)) - 1 + least
        place = (lowest[start] & np.uint64((1 << _PLACE) - 1)).astype(np.int64)
        found.append((start + at, end - start, mixed(pieces[place]).view(np.int64), hashes.between(start, end).view(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


def maximal_repeats(texts: list[bytes], least: int) -> Iterator[tuple[int, int, int, int]]:
    """Where the maximal repeats of at least ``least`` bytes in ``texts`` occur: (text, offset, length, passage).

    Every place is given once, with the longest of the repeats that start there.
    ``passage`` is a hash of their first ``least`` bytes, so it brings together
    all places of a repeat and of those that continue it.  What precedes the
    start of a text is taken to differ everywhere.
    """
    data = b"".join(texts)
    ends = np.cumsum([len(t) for t in texts])
    starts = ends - [len(t) for t in texts]
    windows = np.maximum(ends - starts - least + 1, 0)
    owner = np.repeat(np.arange(len(texts)), windows)
    place = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows) + starts[owner]
    if not len(place):
        return
    hashes = Hashes(data)
    # Only windows that occur again and follow different bytes can start a maximal repeat.
    window = hashes.between(place, place + least)
    order = np.argsort(window, kind="stable")
    first = np.flatnonzero(np.concatenate(([True], window[order][1:] != window[order][:-1])))
    size = np.diff(np.append(first, len(order)))
    before = np.where(place == starts[owner], -1, np.frombuffer(data, np.uint8)[place - 1].astype(np.int64))
    low, high = np.minimum.reduceat(before[order], first), np.maximum.reduceat(before[order], first)
    chosen = order[np.repeat((size > 1) & ((low < high) | (low < 0)), size)]

    end = ends[owner]
    suffixes = sorted((data[p:e], b, t, p) for p, e, b, t in zip(place[chosen].tolist(), end[chosen].tolist(), before[chosen].tolist(), owner[chosen].tolist()))
    # Each open interval: its common prefix, the byte before all of its suffixes or -2, and those not reported yet.
    open_intervals: list[list] = []
    for i in range(1, len(suffixes) + 1):
        shared = _common_prefix(suffixes[i - 1][0], suffixes[i][0]) if i < len(suffixes) else 0
        shared = shared if shared >= least else 0
        left, waiting = suffixes[i - 1][1], [i - 1]
        while open_intervals and open_intervals[-1][0] > shared:
            length, others, own = open_intervals.pop()
            left = others if others == left and left >= 0 else -2
            waiting = own + waiting
            if left == -2:
                passage = xxhash.xxh64_intdigest(suffixes[i - 1][0][:least]) - (1 << 63)
                for _, _, text, p in (suffixes[j] for j in waiting):
                    yield text, p - int(starts[text]), length, passage
                waiting = []
        if shared and open_intervals and open_intervals[-1][0] == shared:
            top = open_intervals[-1]
            top[1] = top[1] if top[1] == left and left >= 0 else -2
            top[2] += waiting
        elif shared:
            open_intervals.append([shared, left, waiting])


def _common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differing.bit_length() + 7) // 8


def _zipped(names: list[str]) -> Column:
    return F.inline(F.arrays_zip(*names))


def _keyed(docs: DataFrame) -> DataFrame:
    """doc_id, a hash of the text, and the text; rows that repeat both count as one key with several places."""
    return docs.select("doc_id", F.xxhash64("text").alias("digest"), "text")


def _candidates(docs: DataFrame, least: int) -> DataFrame:
    """The neighbourhoods whose piece occurs more than once, and a few others, with the document that each lies in."""
    encoded = lambda text: (text or "").encode()
    pieces = map_texts(docs, lambda texts: {"piece": [neighbourhoods(encoded(t), least)[2] for t in texts]}, "piece array<long>", [])
    repeated = store(pieces.select(F.explode("piece").alias("hash")).groupBy("hash").count().where("count > 1").select(F.lit(0).alias("part"), "hash"), "pieces")
    blocks = docs.sparkSession.sparkContext.broadcast(make_filters(repeated, {0: repeated.count()}))
    names = ["start", "length", "piece", "content"]

    def likely(texts: list[str | None]) -> dict:
        rows = []
        for text in texts:
            found = neighbourhoods(encoded(text), least)
            kept = may_hold(blocks.value[0], found[2].view(np.uint64))
            rows.append([x[kept] for x in found])
        return {name: [row[i].astype(np.int32) if i < 2 else row[i] for row in rows] for i, name in enumerate(names)}

    found = map_texts(_keyed(docs), likely, "start array<int>, length array<int>, piece array<long>, content array<long>", ["doc_id", "digest"])
    return store(found.select("doc_id", "digest", _zipped(names)), "neighbourhoods")


def _in_suffix_arrays(stretches: DataFrame, least: int) -> DataFrame:
    """Maximal repeats among the stretches (piece, content, bytes) of each piece."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, last = [], 0, None

        def repeats() -> pa.RecordBatch:
            found = list(maximal_repeats([r[2] for r in rows], least))
            columns = [[rows[t][0] for t, *_ in found], [rows[t][1] for t, *_ in found], *([f[i] for f in found] for i in (1, 2, 3))]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if i in (2, 3) else pa.int64()) for i, c in enumerate(columns)], ["piece", "content", "offset", "size", "passage"])

        for batch in batches:
            for row in (r for at in range(0, batch.num_rows, 256) for r in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns))):
                if size > _TOGETHER and row[0] != last:  # different pieces share nothing
                    yield repeats()
                    rows, size = [], 0
                last = row[0]
                rows.append(row)
                size += len(row[2])
        yield repeats()

    ordered = stretches.repartition("piece").sortWithinPartitions("piece")
    return ordered.select("piece", "content", "bytes").mapInArrow(scan, "piece long, content long, offset int, size int, passage long")


def _window_by_window(stretches: DataFrame, least: int) -> DataFrame:
    """Repeated windows among the stretches of pieces too common for one suffix array."""

    def windows(stretch: list[bytes]) -> dict:
        places = [np.arange(len(s) - least + 1) for s in stretch]
        return {"offset": [p.astype(np.int32) for p in places], "passage": [Hashes(s).between(p, p + least).view(np.int64) for s, p in zip(stretch, places)]}

    found = map_texts(stretches.withColumn("text", F.col("bytes")), windows, "offset array<int>, passage array<long>", ["piece", "content"])
    found = store(found.select("piece", "content", _zipped(["offset", "passage"])), "windows")
    repeated = found.groupBy("piece", "passage").count().where("count > 1").drop("count")
    return found.join(repeated, ["piece", "passage"]).select("piece", "content", "offset", F.lit(least).alias("size"), "passage")


def _among(keys: DataFrame) -> Column:
    """Whether the column ``digest`` may be among those of ``keys``; texts that cannot be need no shuffle."""
    digests = keys.select(F.lit(0).alias("part"), F.col("digest").alias("hash")).distinct()
    blocks = keys.sparkSession.sparkContext.broadcast(make_filters(digests, {0: digests.count()}))

    @F.pandas_udf("boolean")
    def among(digest: pd.Series) -> pd.Series:
        return pd.Series(may_hold(blocks.value[0], digest.to_numpy().view(np.uint64)))

    return among("digest")


def _found(docs: DataFrame, least: int, array_bytes: int) -> tuple[DataFrame, DataFrame]:
    """The neighbourhoods that may repeat, and what repeats in each content: piece, content, offset, size, passage."""
    candidates = _candidates(docs, least)
    places = F.struct("doc_id", "digest", "start", "length")
    distinct = store(candidates.groupBy("piece", "content").agg(F.count(F.lit(1)).alias("places"), F.min(places).alias("place")), "contents")
    pieces = distinct.groupBy("piece").agg(F.count(F.lit(1)).alias("contents"), F.sum("place.length").alias("bytes")).where("contents > 1")
    compared = distinct.join(pieces, "piece").select("piece", "content", "place.*", (F.col("bytes") > array_bytes).alias("common"))
    by_doc = store(compared.groupBy("doc_id", "digest").agg(F.collect_list(F.struct("piece", "content", "common", "start", "length")).alias("wanted")), "wanted")
    texts = _keyed(docs).where(_among(by_doc))
    cut = texts.join(by_doc, null_safe(texts, by_doc, ["doc_id", "digest"])).withColumn("bytes", F.col("text").cast("binary"))
    stretches = store(cut.select(F.inline(F.transform("wanted", lambda w: F.struct(
        w["piece"].alias("piece"), w["content"].alias("content"), w["common"].alias("common"),
        F.substring("bytes", w["start"] + 1, w["length"]).alias("bytes"))))), "stretches")
    whole = distinct.where("places > 1").select("piece", "content", F.lit(0).alias("offset"), F.col("place.length").alias("size"), F.col("content").alias("passage"))
    compared = _in_suffix_arrays(stretches.where("not common"), least).unionByName(_window_by_window(stretches.where("common"), least))
    return candidates, whole.unionByName(compared)


def _placed(candidates: DataFrame, found: DataFrame, *columns: str) -> DataFrame:
    """doc_id, digest, start, size and further ``columns`` of everything ``found``, wherever its content occurs."""
    # Stored, so that Spark can split the join where one content fills a third of all places.
    found = store(found.groupBy("piece", "content").agg(F.collect_set(F.struct("offset", "size", *columns)).alias("repeats")), "repeats")
    placed = candidates.join(found, ["piece", "content"]).select("doc_id", "digest", "start", F.inline("repeats"))
    return placed.select("doc_id", "digest", (F.col("start") + F.col("offset")).alias("start"), "size", *columns)


def repeated_passages(docs: DataFrame, least: int = LEAST, array_bytes: int = ARRAY_BYTES) -> DataFrame:
    """All occurrences of the passages of at least ``least`` (over 32) bytes that ``docs`` (doc_id, text) repeat.

    Returns doc_id, digest (xxhash64 of the text), start and size in UTF-8 bytes,
    and passage: places with equal passage begin with the same ``least`` bytes
    or more, and size says how far a place agrees with another one.  A long
    repeat is reported in overlapping parts, one for each neighbourhood.
    Passages never cross documents; occurrences in one document count, also if
    they overlap.  Null and shorter texts have none.
    """
    return _placed(*_found(docs, least, array_bytes), "passage")


def without_spans(data: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``data`` without the bytes that the (start, size) ``spans`` cover, and the number of runs that this removes."""
    kept, at, runs, end = [], 0, 0, -1
    for start, size in sorted(spans):
        if start > end:
            kept.append(data[at:start])
            runs += 1
        end = max(end, start + size)
        at = end
    return b"".join([*kept, data[at:]]), runs


def remove_repeats(docs: DataFrame, least: int = LEAST, array_bytes: int = ARRAY_BYTES) -> DataFrame:
    """doc_id, n_bytes, kept (binary) and n_spans of ``docs`` (doc_id, text) without any repeated passage.

    Every byte under a passage of ``least`` bytes that also starts anywhere else
    goes; n_spans counts the runs removed.  Null texts are empty; rows that repeat each other lose what they share.
    """
    places = _placed(*_found(docs, least, array_bytes))
    spans = store(places.groupBy("doc_id", "digest").agg(F.collect_set(F.struct("start", "size")).alias("spans")), "spans")
    data = F.coalesce("text", F.lit("")).cast("binary").alias("data")
    texts = _keyed(docs).withColumn("repeats", _among(spans))
    cut, whole = texts.where("repeats"), texts.where("not repeats").select("doc_id", data)
    # Neither part runs two Python workers in one task: a merge join starts new tasks, and whole texts need no second worker.
    cut = cut.join(spans.hint("merge"), null_safe(cut, spans, ["doc_id", "digest"]), "left").select(cut["doc_id"], F.struct(data, "spans").alias("text"))

    def removed(rows: list[dict]) -> dict:
        made = [without_spans(r["data"], [(s["start"], s["size"]) for s in r["spans"] or []]) for r in rows]
        return {"n_bytes": [len(r["data"]) for r in rows], "kept": [m[0] for m in made], "n_spans": [m[1] for m in made]}

    whole = whole.select("doc_id", F.octet_length("data").cast("long").alias("n_bytes"), F.col("data").alias("kept"), F.lit(0).cast("long").alias("n_spans"))
    return map_texts(cut, removed, "n_bytes long, kept binary, n_spans long", ["doc_id"]).unionByName(whole)


def without_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats, and a checksum of the rest."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
