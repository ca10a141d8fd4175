"""Spelling variants of a corpus's words, found through Bloom-guided neighbourhoods.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Every word's deletions and replacements are generated and probed
against Bloom filters over the vocabulary, one filter for each word length.
Only what passes is joined to the vocabulary, which removes the false
positives.  A rare word then takes its most common near word as its form.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartrank.llm.bloom import BITS_PER_KEY, MAX_BLOCKS, make_filters, may_hold, mixed
from chartrank.llm.common import store
from chartrank.session import ship_by_value

ship_by_value(__name__)

LEAST_LETTERS, LEAST_USES, RATIO = 7, 2, 10
LONG = 40  # words of at least so many letters share a filter
_PROBED_AT_ONCE = 1 << 20
_COUNTED_AT_ONCE = 500_000  # distinct words

#: ASCII letters and the characters from U+00C0 to U+00FF, in Latin-1; A-Z count as a-z.
LETTERS = bytes([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)])
_TO_LETTERS = bytes((i + 32 if 65 <= i <= 90 else i if i in LETTERS else 32) for i in range(256))
_VALUE = mixed(np.arange(1, 257, dtype=np.uint64))  # of each letter in a word's hash
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def words_of(text: str | None) -> list[bytes]:
    """The runs of letters in a text, in Latin-1, with A-Z lower-cased."""
    return (text or "").encode("latin-1", "replace").translate(_TO_LETTERS).split()


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """word and n, its number of uses in all texts, for words of at least ``least_letters``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()

        def flush() -> pa.RecordBatch:
            made = pa.RecordBatch.from_arrays(
                [pa.array([w.decode("latin-1") for w in total], pa.string()), pa.array(list(total.values()), pa.int64())], ["word", "n"])
            total.clear()
            return made

        for batch in batches:
            for text in batch.column(0):
                total.update(w for w in words_of(text.as_py()) if len(w) >= least_letters)
                if len(total) > _COUNTED_AT_ONCE:
                    yield flush()
        yield flush()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _powers(n: int) -> np.ndarray:
    steps = np.full(n + 1, _BASE, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _finished(sums: np.ndarray, length: int) -> np.ndarray:
    return mixed(sums + np.uint64(length))


def word_hashes(letters: np.ndarray) -> np.ndarray:
    """Hashes of words of one length, given as rows of Latin-1 letters."""
    length = letters.shape[1]
    return _finished((_VALUE[letters] * _powers(length)[:length]).sum(axis=1, dtype=np.uint64), length)


def edits(letters: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """One-letter deletions and replacements of words of one length, each distinct one once.

    Yields the length of the results, their hashes, and for each the row, the
    place and the new letter (0 for a deletion).  A replacement only puts in
    a later letter: the other direction is found from the other word.
    """
    rows, length = letters.shape
    values, powers = _VALUE[letters], _powers(length)
    before = np.concatenate((np.zeros((rows, 1), np.uint64), np.cumsum(values * powers[:length], axis=1, dtype=np.uint64)), axis=1)
    whole = before[:, -1:]
    # Of equal neighbours only the first goes: deleting the others gives the same word.
    row, place = np.nonzero(np.concatenate((np.ones((rows, 1), bool), letters[:, 1:] != letters[:, :-1]), axis=1))
    shorter = before[row, place] + (whole[row, 0] - before[row, place + 1]) * _INVERSE
    yield length - 1, _finished(shorter, length - 1), row, place, np.zeros(len(row), np.uint8)
    for letter in LETTERS:
        row, place = np.nonzero(letters < letter)
        changed = whole[row, 0] + (_VALUE[letter] - values[row, place]) * powers[place]
        yield length, _finished(changed, length), row, place, np.full(len(row), letter, np.uint8)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``words`` of words of one length, and their letters, in parts of bounded size."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        step = max(1, _PROBED_AT_ONCE // int(length))
        for part in (at[i : i + step] for i in range(0, len(at), step)):
            joined = "".join(words[i] for i in part).encode("latin-1")
            yield part, np.frombuffer(joined, np.uint8).reshape(len(part), length)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs (word, n, other, other_n) of stored ``vocabulary`` words (word, n) one letter apart, each pair once.

    A vocabulary too large for the filters' limit is split by hash and probed in as many passes.
    """
    spark = vocabulary.sparkSession

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            hashes = np.zeros(len(words), np.uint64)
            for at, letters in _by_length(words):
                hashes[at] = word_hashes(letters)
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum([len(w) for w in words], LONG), pa.int32()), pa.array(hashes.view(np.int64))], ["part", "hash"])

    hashes = vocabulary.select("word").mapInArrow(hashed, "part int, hash long")
    sizes = {r["part"]: r["count"] for r in hashes.groupBy("part").count().collect()}  # a row for each length
    passes = max(1, -(-sum(sizes.values()) * BITS_PER_KEY // (64 * MAX_BLOCKS)))
    if not sizes:
        return vocabulary.select("word", "n", F.col("word").alias("other"), F.col("n").alias("other_n"))

    def candidates(turn: int) -> DataFrame:
        here = hashes.where(F.pmod("hash", F.lit(passes)) == turn)
        filters = spark.sparkContext.broadcast(make_filters(here, {length: n // passes for length, n in sizes.items()}))

        def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words, own, made = batch.column(0).to_pylist(), [], []

                def hits() -> pa.RecordBatch:
                    rows = pa.array(np.concatenate(own))
                    return pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), pa.array(made, pa.string())], ["word", "n", "other"])

                for at, letters in _by_length(words):
                    for length, found, row, place, letter in edits(letters):
                        if (blocks := filters.value.get(min(length, LONG))) is None:
                            continue
                        passed = may_hold(blocks, found)
                        if passes > 1:
                            passed &= np.mod(found.view(np.int64), passes) == turn
                        hit = np.flatnonzero(passed)
                        own.append(at[row[hit]])
                        for word, p, new in zip(own[-1].tolist(), place[hit].tolist(), letter[hit].tolist()):
                            word = words[word]
                            made.append(word[:p] + (chr(new) if new else "") + word[p + 1 :])
                    if len(made) > _COUNTED_AT_ONCE:
                        yield hits()
                        own, made = [], []
                if made:
                    yield hits()

        return vocabulary.select("word", "n").mapInArrow(probed, "word string, n long, other string")

    found = reduce(DataFrame.unionByName, [candidates(turn) for turn in range(passes)])
    return found.join(vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other").select("word", "n", "other", "other_n")


def group_spellings(words: DataFrame, least_letters: int = LEAST_LETTERS, least_uses: int = LEAST_USES, ratio: int = RATIO) -> DataFrame:
    """Join the spelling variants among ``words`` (word, n) to the words they stand for.

    Words are letters as in ``words_of``; rows that repeat a word add up, and
    null words, shorter words and those with fewer uses take no part.  Returns
    word, n, n_near (how many words are near), form, form_n and root.  The form
    is the near word with the most uses, ties to the first in code-point
    order, if it has at least ``ratio`` (above 1) times the word's uses; the root
    is where following the forms ends, the word itself if it has none.
    """
    counted = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    vocabulary = store(counted.where(F.col("n") >= least_uses), "vocabulary")
    pairs = store(near_words(vocabulary), "near_words")
    both = pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("order"), "other")).alias("best"))
    common = -F.col("best.order") >= F.col("n") * ratio
    formed = store(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.other")).alias("form"),
        F.when(common, -F.col("best.order")).alias("form_n")), "forms")

    # Uses grow with every form, so the chains are short; each pass doubles the distance that they are followed.
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = store(roots, "roots")
        above = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(above, "root", "left_semi").isEmpty():
            break
        roots = roots.join(above, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return formed.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
