"""Quality scores by positive-unlabelled learning.

Some documents are known to be good; nothing is known about the others, which
are a mixture of good and bad.  The classifier minimises the non-negative
unbiased risk: the unlabelled texts count as bad, less the share of good ones
that an estimate of the class prior says is among them, and where that makes
the estimated risk of the bad class negative, it steps back.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartrank.llm.common import held_out, map_texts, sampled_texts
from chartrank.llm.logistic import fit_logistic, sigmoid
from chartrank.session import ship_by_value
from chartrank.sources.tables import read_table

ship_by_value(__name__)

SAMPLE_ROWS = 6000  # trusted positives, and unlabelled texts, to learn from, at most
THRESHOLD = 0.3
PIECE = 1 << 16  # bytes compressed at once


def text_features(text: str | None) -> np.ndarray:
    """What kinds of characters a text has, and how much it repeats itself."""
    data = (text or "").encode()
    size = len(data) or 1
    kinds = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    letters = kinds[65:91].sum() + kinds[97:123].sum() + kinds[128:].sum() + 1
    words, lines = data.split(), data.split(b"\n")
    count = len(words) or 1
    different = len(set(words))
    # Longer texts repeat more words by nature: compare with their square root.
    packed = sum(len(zlib.compress(data[i : i + PIECE], 1)) for i in range(0, len(data), PIECE))
    again = sum(a == b for a, b in zip(words, words[1:]))
    return np.array([
        kinds[65:91].sum() / letters, kinds[48:58].sum() / size, kinds[128:].sum() / size,
        *(np.sqrt(kinds[[*map(ord, marks)]].sum() / count) for marks in ("!", "?", ".", ",", "#*%$&@~^", "<>{}[]|\\", "-_=+/", ":;", "\"'()")),
        kinds[[9, 10, 13]].sum() / count, min(size / count, 30.0), math.log1p(count),
        different / count, math.log(different + 1) - 0.7 * math.log(count + 1), again / count,
        len(set(lines)) / len(lines), packed / size, math.log1p(packed)])


def _expanded(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, x**2])


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives among the unlabelled, from scores that tell the two samples apart.

    Where only positives score, the unlabelled hold as many of them as their
    share: the smallest ratio of the two samples' upper tails, over tails that
    are large enough to be measured.
    """
    cuts = np.quantile(positive, np.linspace(0.0, 0.7, 71))
    above = lambda x: np.array([(x >= c).mean() for c in cuts])
    return float(np.clip((above(unlabelled) / above(positive)).min(), 0.05, 0.98))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.02, seed: int = 0):
    """Weights of a linear classifier with the least non-negative risk (logistic loss, Adam)."""
    rng = np.random.default_rng(seed)
    w = np.zeros(positive.shape[1])
    first, second = np.zeros_like(w), np.zeros_like(w)
    softplus = lambda z: np.logaddexp(0, z)
    for step in range(1, steps + 1):
        p = positive[rng.integers(0, len(positive), 1000)]
        u = unlabelled[rng.integers(0, len(unlabelled), 1000)]
        at_p, at_u = p @ w, u @ w
        as_bad = softplus(at_u).mean() - prior * softplus(at_p).mean()
        slope_bad = u.T @ sigmoid(at_u) / len(u) - prior * (p.T @ sigmoid(at_p)) / len(p)
        slope = -slope_bad if as_bad < 0 else slope_bad - prior * (p.T @ sigmoid(-at_p)) / len(p)
        slope = slope + 1e-3 * w
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w = w - rate * (1 - step / steps) * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w


def fit_quality(positive: list[str], unlabelled: list[str]):
    """A scorer of lists of texts.  Without either sample, every text scores 0.5."""
    if not positive or not unlabelled:
        return lambda texts: np.full(len(texts), 0.5)
    rows = [_expanded(np.array([text_features(t) for t in texts])) for texts in (positive, unlabelled)]
    # An ordinary classifier of the two samples, to read the prior from its scores.
    apart = fit_logistic(np.concatenate(rows), np.repeat([1.0, 0.0], [len(r) for r in rows]))
    prior = estimate_prior(apart(rows[0]), apart(rows[1]))
    mean, scale = rows[1].mean(axis=0), rows[1].std(axis=0) + 1e-9
    design = lambda x: np.column_stack([np.ones(len(x)), np.clip((x - mean) / scale, -8, 8)])
    w = fit_positive_unlabelled(design(rows[0]), design(rows[1]), prior)
    return lambda texts: sigmoid(design(_expanded(np.array([text_features(t) for t in texts]))) @ w)


def quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS):
    """Fit on at most ``sample_rows`` documents that ``labels`` (doc_id, quality) trusts and as many of any kind.

    Both come from outside the held-out fold, and negative labels are not read.
    """
    learn = ~held_out(F.col("doc_id"), 5, 0)
    trusted = labels.where(learn & (F.col("quality") == 1)).select("doc_id").distinct()
    pick = lambda ids: sampled_texts(docs, ids, sample_rows)["text"].to_list()
    return fit_quality(pick(trusted), pick(docs.where(learn).select("doc_id").distinct()))


def score_quality(docs: DataFrame, model, keep: list[str]) -> DataFrame:
    """``keep`` and ``quality``, the probability that a whole text is good.  Null texts score as empty ones."""
    return map_texts(docs, lambda texts: {"quality": model(texts)}, "quality double", keep)


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_quality(docs, quality_model(docs, read_table(spark, tables_dir, "labels")), ["doc_id"])
    return scored.select(
        "doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= THRESHOLD).cast("int").alias("predicted"))
