"""Document fingerprints: a Merkle tree over sections and paragraphs.

Blank lines separate sections, line ends paragraphs.  A paragraph's node is
the SHA-256 of its text, a section's that of its paragraphs' nodes, and the
root, the fingerprint, that of the sections' nodes.  Equal roots mean equal
texts.  Where roots differ, the branches that differ show where.  Below the
paragraphs, short blocks are hashed as well: the share of blocks that two
trees have in common measures how alike their texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartrank.sources.tables import read_table

BLOCK = 32  # characters
_NO_ID = -(2**63)  # null ids come last in descending order


def merkle_tree(text: Column) -> Column:
    """Sections as arrays of paragraphs (node, blocks).  Null is the empty text, one empty paragraph."""

    def paragraph(p: Column) -> Column:
        blocks = F.regexp_extract_all(p, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
        return F.struct(F.sha2(p, 256).alias("node"), F.transform(blocks, lambda b: F.hash(b)).alias("blocks"))

    sections = F.split(F.coalesce(text, F.lit("")), "\n\n", -1)
    return F.transform(sections, lambda s: F.transform(F.split(s, "\n", -1), paragraph))


def root(tree: Column) -> Column:
    """The fingerprint of a tree, as lowercase hex."""
    section = lambda s: F.sha2(F.array_join(s["node"], " "), 256)
    return F.sha2(F.array_join(F.transform(tree, section), " "), 256)


def tree_blocks(tree: Column) -> Column:
    """The distinct blocks of a tree."""
    return F.array_distinct(F.flatten(F.flatten(F.transform(tree, lambda s: s["blocks"]))))


def likeness(a: Column, b: Column) -> Column:
    """Share of blocks that two trees have in common, from 0 to 1 (both empty: 1)."""
    total = F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / total)


def changed_paragraphs(a: Column, b: Column) -> Column:
    """(section, paragraph) of the branches of tree ``a`` that differ from the same place in ``b``, from 0."""
    changed = lambda s, i: F.transform(
        F.filter(
            F.transform(s, lambda p, j: F.struct(j.alias("paragraph"), (~p["node"].eqNullSafe(F.get(F.get(b, i), j)["node"])).alias("differs"))),
            lambda x: x["differs"]),
        lambda x: F.struct(i.alias("section"), x["paragraph"].alias("paragraph")))
    return F.flatten(F.transform(a, changed))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next``: ``columns`` of the document that follows in descending ``doc_id``; the first follows the last.

    Ranges of ids are dealt to tasks, and the largest id of each range is also
    dealt to the range above, whose last document it follows.  The ranges come
    from a sketch of the ids, so the work is one pass over the ids and one
    shuffle of the documents.  Rows that share an id follow in the order of
    their text's hash; null ids come last.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID))
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sketch = docs.agg(
        F.percentile_approx(key, [i / ranges for i in range(1, ranges)] or [0.5], max(10_000, 20 * ranges)).alias("bounds"),
        F.max(key).alias("top")).first()
    tops = sorted({*(sketch["bounds"] or []), sketch["top"]} - {None}) or [0]
    bounds = F.split(F.lit(",".join(map(str, tops))), ",").cast("array<long>")
    # Binary search: the number of ranges whose largest id is below this one.
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(tops).bit_length()))))
    below = F.aggregate(steps, F.lit(0), lambda low, step: F.when(
        (low + step <= len(tops)) & (F.get(bounds, low + step - 1) < F.col("__key")), low + step).otherwise(low))
    spread = docs.withColumn("__key", key).withColumn("__range", below)
    also = F.when(F.get(bounds, F.col("__range")) == F.col("__key"), (F.col("__range") + 1) % len(tops))
    spread = spread.withColumn("__at", F.explode(F.array_compact(F.array(
        F.struct(F.col("__range").alias("range"), F.lit(False).alias("guest")),
        F.when(also.isNotNull(), F.struct(also.alias("range"), F.lit(True).alias("guest")))))))
    order = Window.partitionBy("__at.range").orderBy("__at.guest", F.desc("__key"), F.xxhash64("text"))
    return spread.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("not __at.guest").select(*docs.columns, "next")


def edit_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    In the edited copy, the last third of the characters gives way to as many
    from the start of the next document.  Null texts are empty.  Returns
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("tree", merkle_tree(F.col("text")))
    docs = docs.select("doc_id", "text", root(F.col("tree")).alias("fingerprint"), tree_blocks(F.col("tree")).alias("blocks"))
    docs = with_next(docs, ["text", "blocks"]).withColumn("n_chars", F.length("text").cast("long"))
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - cut), F.substring("next.text", F.lit(1), cut))
    docs = docs.withColumn("edited", edited).withColumn("tree", merkle_tree(F.col("edited")))
    return docs.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", root(F.col("tree")).alias("edited_fingerprint"),
        likeness(F.col("blocks"), tree_blocks(F.col("tree"))).alias("near_edited"),
        likeness(F.col("blocks"), F.col("next.blocks")).alias("near_next"))


def edit_fingerprints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return edit_fingerprints(read_table(spark, tables_dir, "documents"))
