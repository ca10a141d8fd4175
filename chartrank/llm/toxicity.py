"""Toxicity by compression distance.

Text compresses better with a dictionary of its own kind.  zstandard trains one
dictionary on windows of toxic texts and one on ordinary text; both go on with
a larger part trained on ordinary text, so that common language costs the same.
A window of toxic text is then shorter by the first.  How much shorter, over all
windows of a text, is calibrated to a probability on labelled texts that the
dictionaries have not seen.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartrank.llm.common import held_out, map_texts, sampled_texts
from chartrank.llm.logistic import fit_logistic
from chartrank.session import ship_by_value
from chartrank.sources.tables import read_table

ship_by_value(__name__)

SAMPLE_ROWS = 8000  # labelled documents to learn from, at most
THRESHOLD = 0.3
WINDOW = re.compile(rb"(?s).{1,128}(?:\s|$)|.{128}")  # bytes, cut at white space where there is any
WORD = re.compile(r"\w+")
SHARED_BYTES, OWN_BYTES, LEVEL = 100_000, 1000, 7
GRAM = 5


def _grams(word: str) -> list[str]:
    padded = f" {word} "
    return [padded[i : i + GRAM] for i in range(max(1, len(padded) - GRAM + 1))]


def telling_grams(toxic: list[str], ordinary: list[str]) -> set[str]:
    """Word parts that toxic texts hold far more often than ordinary ones."""
    counts = []
    for texts in (toxic, ordinary):
        counts.append(Counter())
        for text in texts:
            counts[-1].update({g for w in set(WORD.findall(text.lower())) for g in _grams(w)})
    return {g for g, n in counts[0].items() if n >= 6 and n / len(toxic) >= 25 * (counts[1][g] + 0.5) / len(ordinary)}


def toxic_windows(toxic: list[str], telling: set[str]) -> list[bytes]:
    """Samples of what is toxic in the texts: their words with telling parts, with a character on either side.

    Whole toxic texts are mostly ordinary language, and so would a dictionary trained on them be.
    """
    windows = []
    for text in toxic:
        text = text.lower()
        windows += [text[max(0, m.start() - 1) : m.end() + 1] for m in WORD.finditer(text) if not telling.isdisjoint(_grams(m.group()))]
    return ["".join(windows[i : i + 8]).encode() for i in range(0, len(windows), 8)]  # the trainer passes over very short samples


def _trained(samples: list[bytes], size: int) -> bytes:
    """A dictionary of at most ``size`` bytes.

    The trainer favours what comes first, so samples are shuffled: in the
    order of their texts, whole scripts would be left out.
    """
    samples = random.Random(0).sample(samples, len(samples))
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to select from: all of them then
        return b"".join(samples)[:size]


def train_dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """Contents of the toxic and the ordinary dictionary."""
    pieces = [text[i : i + 512] for text in (t.lower().encode() for t in ordinary) for i in range(0, len(text), 512)]
    shared = _trained(pieces, SHARED_BYTES)
    own = _trained(toxic_windows(toxic, telling_grams(toxic, ordinary)), OWN_BYTES)
    other = _trained(pieces, max(len(own), 256))  # the least that the trainer makes
    # Equally long, so that what both share lies at equal distances.
    size = min(len(own), len(other))
    return own[len(own) - size :] + shared, other[len(other) - size :] + shared


class Distance:
    """Compares the compressed lengths of a text's windows under both dictionaries."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.compress = []
        for content in (toxic, ordinary):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            self.compress.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=dictionary, write_checksum=False, write_content_size=False, write_dict_id=False).compress)

    def features(self, text: str | None) -> list[float]:
        """Mean and largest saving in bytes, and the share and number of windows that save at least 2 and 4."""
        toxic, ordinary = self.compress
        saved = np.array([len(ordinary(w)) - len(toxic(w)) for w in WINDOW.findall((text or "").lower().encode())] or [0])
        some, much = (saved >= 2).sum(), (saved >= 4).sum()
        return [saved.mean(), min(saved.max(), 12), some / len(saved), much / len(saved), np.log1p(some), np.log1p(much), np.log1p(len(saved))]


def fit_toxicity(sample: pd.DataFrame):
    """A scorer of lists of texts, from labelled ones (text, toxic).

    Three in five texts make the dictionaries, the others calibrate.  With one
    class alone, every text scores that class's share.
    """
    part = np.arange(len(sample)) % 5 < 3
    text, toxic = sample["text"], sample["toxic"].to_numpy(dtype=bool) if len(sample) else np.zeros(0, dtype=bool)
    if toxic.all() or not toxic.any() or len({*toxic[part]}) < 2 or len({*toxic[~part]}) < 2:
        share = float(toxic.mean()) if len(toxic) else 0.0
        return lambda texts: np.full(len(texts), share)
    contents = train_dictionaries(text[part & toxic].to_list(), text[part & ~toxic].to_list())
    distance = Distance(*contents)
    model = fit_logistic(np.array([distance.features(t) for t in text[~part]]), toxic[~part])
    made = []  # compressors cannot be sent to tasks: each task makes its own

    def score(texts: list[str | None]) -> np.ndarray:
        if not made:
            made.append(Distance(*contents))
        return model(np.array([made[0].features(t) for t in texts]))

    return score


def toxicity_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS):
    """Fit on at most ``sample_rows`` rows of ``labels`` (doc_id, toxic) outside the held-out fold.

    A document labelled twice is toxic if any label says so; null labels take no part.
    """
    ids = labels.where(~held_out(F.col("doc_id"), 4, 2) & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return fit_toxicity(sampled_texts(docs, ids, sample_rows))


def score_toxicity(docs: DataFrame, model, keep: list[str]) -> DataFrame:
    """``keep`` and ``toxicity``, the probability that a whole text is toxic.  Null texts score as empty ones."""
    return map_texts(docs, lambda texts: {"toxicity": model(texts)}, "toxicity double", keep)


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_toxicity(docs, toxicity_model(docs, read_table(spark, tables_dir, "labels")), ["doc_id"])
    return scored.select(
        "doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
