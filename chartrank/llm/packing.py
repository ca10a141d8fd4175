"""Best-fit packing of tokenised documents into sequences of a fixed length.

Pieces of equal length are interchangeable, so the packing is worked out on the
number of pieces of each length alone: a table of at most ``capacity`` counts,
whatever the corpus.  The largest piece left opens a sequence; sums of one, two
and three available lengths are indexed, and a combination that fills the gap
exactly is used as often as the counts allow.  Where none does, the
combination that leaves the smallest gap goes in.  The resulting patterns are
then dealt to the pieces by their rank among all pieces, in parallel.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chartrank.llm.common import store
from chartrank.operators.ordinal import global_row_number
from chartrank.session import ship_by_value
from chartrank.sources.tables import read_table

ship_by_value(__name__)

CAPACITY = 1024
END_ID = 2  # closes every document
#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_encoding(vocabulary: str) -> tiktoken.Encoding:
    """The encoding of a byte-level BPE tokenizer file (JSON text), in its faster implementation.

    Such files write each byte as a printable character: the printable bytes as
    themselves, the others in order from U+0100.  Token ids follow the merge order.
    """
    spec = json.loads(vocabulary)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(other)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Token ids by the faster implementation, and by the other one for texts that it refuses, such as a million spaces."""

    def __init__(self, vocabulary: str):
        self.vocabulary, self.fast, self.any = vocabulary, byte_level_encoding(vocabulary), None

    def __call__(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            self.any = self.any or Tokenizer.from_str(self.vocabulary)
            return np.array(self.any.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and cut them into pieces of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a byte-level BPE file, read once and sent to
    the tasks.  Every document ends with ``end_id``; null texts are empty.
    Longer documents have a shorter first piece, if any, and full ones after
    it.  Returns doc_id, piece (from 0), start, length and ids (binary,
    little-endian unsigned 32-bit).
    """
    with open(tokenizer, encoding="utf-8") as f:
        vocabulary = f.read()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = Encoder(vocabulary)
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encode(text or ""), end_id).astype("<u4")
                first = len(ids) % capacity or capacity
                bounds = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(doc_id, i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                size += ids.nbytes
                if size > 1 << 24:
                    yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
                    rows, size = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    # Ids travel as text, so that a null among them does not turn the others into floats.
    kind = docs.schema["doc_id"].dataType
    pieces = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        cut, "doc_id string, piece int, start long, length long, ids binary")
    return pieces.withColumn("doc_id", F.col("doc_id").cast(kind))


def fill_patterns(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """Pack ``counts`` pieces of each length: (how many sequences, lengths in them), in order."""
    left = dict(counts)
    patterns = []

    def combination(gap: int, used: dict[int, int]) -> list[int]:
        """One to three available lengths with the largest sum up to ``gap``; the fewest for that sum."""
        free = {n: c - used.get(n, 0) for n, c in left.items() if n <= gap and c > used.get(n, 0)}
        if not free:
            return []
        lengths = sorted(free, reverse=True)
        fits = (1 << (gap + 1)) - 1
        ones = pairs = triples = 0
        for n in lengths:
            ones |= 1 << n
        for n in lengths:
            pairs |= (ones if free[n] > 1 else ones & ~(1 << n)) << n
        for n in lengths:
            triples |= pairs << n
        sums = (ones | pairs | triples) & fits
        while True:  # a triple may need more pieces of a length than there are: then the next sum
            total = sums.bit_length() - 1
            if free.get(total):
                return [total]
            if pairs >> total & 1:
                for n in lengths:
                    if free.get(total - n, 0) > (2 * n == total):
                        return [n, total - n]
            for n in lengths:
                if n < total and pairs >> (total - n) & 1:
                    for m in lengths:
                        trio = [n, m, total - n - m]
                        if trio[2] > 0 and all(free.get(x, 0) >= trio.count(x) for x in trio):
                            return trio
            sums ^= 1 << total

    while left:
        largest = max(left)
        pattern, used, gap = [largest], {largest: 1}, capacity - largest
        while gap and (more := combination(gap, used)):
            pattern += more
            gap -= sum(more)
            for n in more:
                used[n] = used.get(n, 0) + 1
        times = min(left[n] // k for n, k in used.items())
        patterns.append((times, pattern))
        for n, k in used.items():
            left[n] -= times * k
            if not left[n]:
                del left[n]
    return patterns


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to stored ``pieces`` with a ``length`` of 1 to ``capacity``.

    The pieces of a sequence follow each other without gaps from offset 0.
    Other columns are kept; those named like the added ones are replaced.  An
    empty table stays empty.
    """
    pieces = pieces.drop("sequence_id", "offset")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # ``capacity`` rows at most
    rank, at = {}, 0
    for n in sorted(counts):
        rank[n], at = at, at + counts[n]
    # Each slot of a pattern takes a run of consecutive ranks: (first rank, first sequence, offset).
    runs, sequence = [], 0
    for times, pattern in fill_patterns(counts, capacity):
        offset = 0
        for n in pattern:
            runs.append((rank[n], sequence, offset))
            rank[n] += times
            offset += n
        sequence += times
    first, sequences, offsets = (np.array(x, dtype=np.int64) for x in zip(*sorted(runs))) if runs else (np.zeros(1, np.int64),) * 3

    @F.pandas_udf("sequence_id long, offset long")
    def place(ranks: pd.Series) -> pd.DataFrame:
        rank = ranks.to_numpy() - 1
        run = np.searchsorted(first, rank, side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[run] + rank - first[run], "offset": offsets[run]})

    ranked = global_row_number(pieces.withColumn("__uid", F.monotonically_increasing_id()), ["length", "__uid"], "__rank")
    return ranked.withColumn("__place", place("__rank")).select(*pieces.columns, "__place.*")


def packed_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Where each piece of ``docs`` lies in the packed sequences, with a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(store(pieces, "pieces"))


def pack_documents_job(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed_documents(read_table(spark, tables_dir, "documents"), tokenizer)
