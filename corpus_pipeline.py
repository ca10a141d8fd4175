"""From raw documents to packed training sequences.

The stages run in order, each on all that the one before has kept: documents in
no known language go, then toxic ones, then near-duplicates; the sources are
mixed to their target weights, and the result is tokenised and packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartrank.llm import language, mixing, packing, simhash, toxicity
from chartrank.llm.common import store
from chartrank.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages that the labelled ones have."""
    whole = docs.select(F.struct(*docs.columns).alias("__doc"), "text")
    found = language.identify(whole, language.language_identifier(docs), ["__doc"])
    return found.where("accepted").select("__doc.*")


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity score leaves below its threshold."""
    model = toxicity.toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity.score_toxicity(docs.select(F.struct(*docs.columns).alias("__doc"), "text"), model, ["__doc"])
    return scored.where(F.col("toxicity") < toxicity.THRESHOLD).select("__doc.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix takes it."""
    taken = mixing.mix_sources(docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("__doc")))
    return taken.select("__doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("__doc.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_languages),
    ("toxicity", not_toxic),
    ("near_duplicates", without_near_duplicates),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents in ``sf_dir``, each result stored before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
