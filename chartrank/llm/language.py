"""Language identification with character language models.

Every language gets an interpolated Kneser-Ney model of four characters,
counted over all labelled texts.  The models of all languages lie side by side
in sorted arrays of packed characters, so one binary search finds a sequence's
probability in each of them.  The language with the lowest cross-entropy per
character wins.  Texts whose cross-entropy is above what nearly all of that
language's own texts of their length have are rejected: they are in none of the
known languages.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartrank.llm.common import held_out, map_texts, store
from chartrank.session import ship_by_value
from chartrank.sources.tables import read_table

ship_by_value(__name__)

ORDER = 4
UNKNOWN = "und"
USUAL_SHARE = 0.995  # of a language's texts set its limit of rejection
MARGIN = 1.25  # the limit lies this much further from the median than that share
LEAST_TEXTS = 100  # of one length, below which a language takes the limits of all languages together
LENGTHS = 13  # classes of text length, each up to twice the one before; the last has no end
CHUNK = 1 << 20  # characters looked up at once
SPACE = 32


def letter_table() -> np.ndarray:
    """For every code point, a 16-bit code if it is a letter, else a space.

    Letters up to U+FFFF are their own codes.  Those beyond take turns in the
    codes that no letter has, so that letters of one script hardly ever share one.
    """
    letter = np.array([chr(i).isalpha() for i in range(0x110000)])
    codes = np.where(letter, np.arange(0x110000), SPACE)
    beyond = np.flatnonzero(letter[0x10000:]) + 0x10000
    free = np.flatnonzero(~letter[:0x10000])
    codes[beyond] = np.resize(free[free > SPACE], len(beyond))
    return codes.astype(np.uint16)


def packed(text: str, letters: np.ndarray) -> np.ndarray:
    """Every run of four characters as one number; anything but letters separates words."""
    chars = letters[np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)]
    chars = np.concatenate(([SPACE] * (ORDER - 1), chars, [SPACE])).astype(np.uint64)
    keep = np.ones(len(chars), dtype=bool)
    keep[ORDER - 1 :] = (chars[ORDER - 1 :] != SPACE) | (chars[ORDER - 2 : -1] != SPACE)
    chars = chars[keep]
    if len(chars) <= ORDER:
        return np.zeros(0, dtype=np.uint64)
    return (chars[:-3] << np.uint64(48)) | (chars[1:-2] << np.uint64(32)) | (chars[2:-1] << np.uint64(16)) | chars[3:]


def chunks(text: str):
    """Long texts in parts."""
    for at in range(0, max(len(text), 1), CHUNK):
        yield text[at : at + CHUNK]


def gram_counts(docs: DataFrame, letters: np.ndarray) -> DataFrame:
    """How often each language's texts hold each sequence: ``docs`` (lang, text) to lang, gram, count."""

    def count(batches):
        totals: dict = defaultdict(lambda: [np.zeros(0, np.uint64), np.zeros(0, np.int64)])

        def flush():
            for lang, (grams, counts) in totals.items():
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts)], ["lang", "gram", "count"])
            totals.clear()

        waiting, size = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(batch.column("lang"), batch.column("text")):
                for part in chunks(text.as_py()):
                    waiting[lang.as_py()].append(packed(part, letters))
                    size += len(part)
                if size > CHUNK:
                    for key, parts in waiting.items():
                        merge(totals[key], parts)
                    waiting, size = defaultdict(list), 0
                    if sum(len(g) for g, _ in totals.values()) > 2_000_000:
                        yield from flush()
        for key, parts in waiting.items():
            merge(totals[key], parts)
        yield from flush()

    return docs.select("lang", "text").mapInArrow(count, "lang string, gram long, count long").groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def merge(total: list, parts: list[np.ndarray]) -> None:
    grams, counts = np.unique(np.concatenate(parts), return_counts=True)
    every, place = np.unique(np.concatenate([total[0], grams]), return_inverse=True)
    total[:] = every, np.bincount(place, weights=np.concatenate([total[1], counts])).astype(np.int64)


class Models:
    """Kneser-Ney models of several languages in shared sorted arrays."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        """``counts`` has the packed sequences of each language and how often they occur."""
        self.langs = sorted(counts)
        self.orders = []  # from one character up: sequences, discounted shares, contexts, weights of the shorter sequence
        current = {lang: counts[lang] for lang in self.langs}
        self.chars = 1 + len(np.unique(np.concatenate([g & np.uint64(0xFFFF) for g, _ in counts.values()])))
        for order in range(ORDER, 0, -1):
            parts = []
            for lang in self.langs:
                grams, n = current[lang]
                once, twice = (n == 1).sum(), (n == 2).sum()
                discount = once / (once + 2 * twice) if once and twice else 0.5
                contexts, place = np.unique(grams >> np.uint64(16), return_inverse=True)
                total = np.bincount(place, weights=n)
                parts.append((grams, (n - discount) / total[place], contexts, discount * np.bincount(place) / total))
                # A shorter sequence counts once for each character before it.
                current[lang] = np.unique(grams & np.uint64((1 << (16 * (order - 1))) - 1), return_counts=True)
            self.orders.insert(0, (*self.side_by_side([p[:2] for p in parts], 0.0), *self.side_by_side([p[2:] for p in parts], 1.0)))
        self.grams = self.orders[-1][0]
        self.logs = np.log(self.probability(self.grams, ORDER)).astype(np.float32)

    @staticmethod
    def side_by_side(columns: list[tuple[np.ndarray, np.ndarray]], default: float) -> tuple[np.ndarray, np.ndarray]:
        keys = np.unique(np.concatenate([k for k, _ in columns]))
        values = np.full((len(keys), len(columns)), default)
        for i, (k, v) in enumerate(columns):
            values[np.searchsorted(keys, k), i] = v
        return keys, values

    @staticmethod
    def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return at, keys[at] == wanted

    def probability(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Probability of each sequence's last character after the others, a column per language."""
        if not order:
            return np.full((len(grams), len(self.langs)), 1 / self.chars)
        keys, shares, contexts, weights = self.orders[order - 1]
        at, known = self.find(keys, grams)
        share = np.where(known[:, None], shares[at], 0.0)
        at, known = self.find(contexts, grams >> np.uint64(16))
        weight = np.where(known[:, None], weights[at], 1.0)
        return share + weight * self.probability(grams & np.uint64((1 << (16 * (order - 1))) - 1), order - 1)

    def entropies(self, text: str, letters: np.ndarray) -> tuple[np.ndarray, int]:
        """Cross-entropy per character in every language, and the number of characters."""
        total, n = np.zeros(len(self.langs)), 0
        for part in chunks(text):
            grams = packed(part, letters)
            if len(grams):
                at, known = self.find(self.grams, grams)
                total -= self.logs[at[known]].sum(axis=0, dtype=np.float64)
                if not known.all():
                    total -= np.log(self.probability(grams[~known], ORDER)).sum(axis=0)
                n += len(grams)
        return total / max(n, 1), n


class Identifier:
    """Predicts languages and knows up to which cross-entropy a text belongs to one."""

    def __init__(self, models: Models | None, letters: np.ndarray):
        self.models, self.letters = models, letters
        # Better than guessing among all characters is the least that a known language gives.
        self.limits = {lang: np.full(LENGTHS, np.log(models.chars)) for lang in models.langs} if models else {}

    def calibrate(self, medians: dict[str, float], own: dict[tuple[str, int], float], pooled: dict[int, float]) -> None:
        """Set the limits from each language's median and the usual excess over it, by language and length or by length alone."""
        for lang in self.models.langs if pooled else []:
            median = medians.get(lang, max(medians.values()))
            for length in range(LENGTHS):
                nearest = min(pooled, key=lambda other: (abs(other - length), other))
                self.limits[lang][length] = median + MARGIN * own.get((lang, length), pooled[nearest])

    def predict(self, texts: list[str | None]) -> dict:
        made: dict = {"lang_pred": [], "score": [], "accepted": [], "entropy": [], "chars": []}
        for text in texts:
            entropy, n = self.models.entropies(text, self.letters) if text and self.models else (np.zeros(1), 0)
            lang, score, accepted = UNKNOWN, 0.0, False
            if n:
                best = int(entropy.argmin())
                lang = self.models.langs[best]
                score = float(1 / np.exp((entropy[best] - entropy) * min(n, 50)).sum())
                accepted = bool(entropy[best] <= self.limits[lang][min(n.bit_length(), LENGTHS) - 1])
            for name, value in zip(made, (lang, score, accepted, float(entropy.min()), n)):
                made[name].append(value)
        return made


def language_identifier(docs: DataFrame) -> Identifier:
    """Learn from all ``docs`` with text and lang outside the held-out fold.

    Every sequence of every text counts.  The limits of rejection come from all
    of these texts too, each scored by models of the half that it is not in.
    Without any labelled text, nothing is identified.
    """
    letters = letter_table()
    known = docs.where(~held_out(F.col("doc_id"), 4, 2) & F.col("text").isNotNull() & F.col("lang").isNotNull())
    half = F.pmod(F.xxhash64("text"), F.lit(2))  # copies of a text are in one half
    table = gram_counts(known.select(F.concat(half.cast("string"), "lang").alias("lang"), "text"), letters).toArrow()
    halves: tuple[dict, dict] = {}, {}
    for key in table.column("lang").unique().to_pylist():
        own = table.filter(pc.equal(table.column("lang"), key))
        grams = own.column("gram").to_numpy().view(np.uint64)
        order = np.argsort(grams)
        halves[int(key[0])][key[1:]] = grams[order], own.column("count").to_numpy()[order]
    whole = {lang: added([h[lang] for h in halves if lang in h]) for lang in halves[0].keys() | halves[1].keys()}
    identifier = Identifier(Models(whole) if whole else None, letters)
    if all(halves):
        scored = [
            identify(known.where(half == n), Identifier(Models(halves[1 - n]), letters), ["lang"]) for n in (0, 1)]
        identifier.calibrate(*usual_entropies(scored[0].unionByName(scored[1])))
    return identifier


def added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences and counts of several texts together."""
    grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(place, weights=np.concatenate([n for _, n in parts])).astype(np.int64)


def usual_entropies(scored: DataFrame) -> tuple[dict, dict, dict]:
    """The median cross-entropy of each language, and how far above it ``USUAL_SHARE`` of the texts stay.

    The excess is given by language and length, where there are enough texts, and by length for all languages.
    """
    length = F.least(F.length(F.bin("chars")), F.lit(LENGTHS)) - 1
    right = scored.where("chars > 0 and lang = lang_pred").select("lang", "entropy", length.alias("length"))
    right = store(right, "entropies")
    medians = {r[0]: r[1] for r in right.groupBy("lang").agg(F.percentile_approx("entropy", 0.5)).collect()}
    if not medians:
        return {}, {}, {}
    middle = F.create_map(*[F.lit(x) for pair in medians.items() for x in pair])[F.col("lang")]
    above = right.withColumn("excess", F.col("entropy") - middle)
    high = F.percentile_approx("excess", USUAL_SHARE).alias("high")
    own = above.groupBy("lang", "length").agg(F.count(F.lit(1)).alias("texts"), high).where(F.col("texts") >= LEAST_TEXTS)
    pooled = above.groupBy("length").agg(high)
    return medians, {(r["lang"], r["length"]): r["high"] for r in own.collect()}, {r["length"]: r["high"] for r in pooled.collect()}


def identify(docs: DataFrame, identifier: Identifier, keep: list[str]) -> DataFrame:
    """``keep``, lang_pred, score, accepted, entropy and chars for every whole text.

    Null texts and those without a letter are ``und``, with score 0, and not accepted.
    """
    return map_texts(docs, identifier.predict, "lang_pred string, score double, accepted boolean, entropy double, chars long", keep)


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify(docs, language_identifier(docs), ["doc_id"])
    return found.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "lang_pred", "score")
