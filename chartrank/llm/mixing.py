"""Mixing the sources of a corpus to target weights by Pareto order sampling.

A source that is to appear ``e`` times in the mix gives every document
``floor(e)`` certain copies.  The rest of its target is drawn: each document
gets a random number u, and the documents are taken in the order of their odds
u / (1 - u) divided by their inclusion odds until the target is reached.  One
that no longer fits is passed over, and the order is followed on.  The
sample has a fixed size, in words, and near enough the wanted inclusion
probabilities, which may differ from document to document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartrank.llm.common import store
from chartrank.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)  # of the sources in code-point order, repeating
MAX_COPIES = 3
_BUCKET_ROWS = 2000  # documents of a source per stretch of the sampling order


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    The targets share the sum of all sizes by weight.  A target stops at
    ``max_copies`` times its source's size, and the excess is shared among the
    others by weight until none is above.  The sources that stop are those
    with the lowest size per weight, so one ordered pass settles all of them.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    nth = F.row_number().over(by_name) - 1
    out = sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), nth % len(weights)).cast("double"))
    out = out.withColumn("ceiling", F.col("source_size") * F.lit(float(max_copies)))
    out = out.withColumn("ratio", F.col("ceiling") / F.col("weight"))
    total = F.sum("source_size").over(everything)
    # The share per weight if the sources before this one stop at their ceilings.
    share = (total - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    out = out.withColumn("stops", F.col("ratio") <= share)
    rest = F.try_divide(
        total - F.sum(F.when(F.col("stops"), F.col("ceiling")).otherwise(0.0)).over(everything),
        F.sum(F.when(F.col("stops"), 0.0).otherwise(F.col("weight"))).over(everything))
    out = out.withColumn("target", F.when(F.col("stops"), F.col("ceiling")).otherwise(F.col("weight") * rest))
    return out.drop("weight", "ceiling", "ratio", "stops")


def _taken(cuts: str) -> Column:
    """Whether a document was drawn: each pass took what was small enough then, up to its cut in the order."""
    return F.exists(cuts, lambda c: (F.col("size") <= c["size"]) & (F.col("order") <= c["order"]))


def _longest_fit(left: DataFrame) -> DataFrame:
    """For each source the first of its documents in the order that fit into ``gap`` together: source, filled, cut.

    Only the stretch of the order in which the gap ends is sorted.  Sources that take nothing are left out.
    """
    upto = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, 0)
    sums = left.groupBy("source", "gap", "stretch").agg(F.sum("size").alias("words"), F.max("order").alias("high"))
    sums = sums.withColumn("upto", F.sum("words").over(upto))
    whole = F.when(F.col("upto") <= F.col("gap"), F.struct("stretch", F.col("upto").alias("filled"), F.col("high").alias("cut")))
    ends = sums.groupBy("source").agg(F.max(whole).alias("whole"), F.min(F.when(F.col("upto") > F.col("gap"), F.col("stretch"))).alias("last"))
    ends = ends.select(F.col("source").alias("__source"), "whole", "last", F.coalesce("whole.filled", F.lit(0)).alias("before"))
    split = left.join(ends, F.col("source").eqNullSafe(F.col("__source")) & (F.col("stretch") == F.col("last")))
    ranked = split.groupBy("source", "gap", "before", "order").agg(F.sum("size").alias("size"))
    ranked = ranked.withColumn("filled", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)))
    ranked = ranked.where("filled <= gap").select("source", "filled", F.col("order").alias("cut"))
    both = ranked.unionByName(ends.where("whole is not null").select(F.col("__source").alias("source"), "whole.filled", "whole.cut"))
    return both.groupBy("source").agg(F.max("filled").alias("filled"), F.max("cut").alias("cut"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    max_copies: int = MAX_COPIES,
    preference: Column | None = None,
    seed: int = 1,
) -> DataFrame:
    """Add size, source_size, target and copies to ``docs`` (doc_id, text, source).

    ``copies`` says how often the mix takes a document, from 0 to
    ``max_copies``.  ``preference`` scales a document's expected copies within
    its source (positive; all alike by default).  The taken words of a source
    come as near its target as its documents' sizes allow.  The draw depends on
    the seed, the id and the text alone, so reruns agree.  Rows that repeat both
    id and text are drawn together.  Null sources form a source of their own;
    null and empty texts have size 0 and are never taken.  Columns of ``docs``
    named like the added ones are replaced.
    """
    wish = F.lit(1.0) if preference is None else preference.cast("double")
    number = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11)
    drawn = {"size": word_count(F.col("text")), "__wish": wish, "__u": (number + 0.5) / F.lit(2.0**53)}
    docs = docs.drop("size", "source_size", "target", "copies")
    narrow = store(docs.select("source", *(c.alias(n) for n, c in drawn.items())), "mix")

    sizes = narrow.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("__wish")).alias("wished"), F.count(F.lit(1)).alias("rows"))
    sources = store(source_targets(sizes, weights, max_copies).withColumn(
        "rate", F.coalesce(F.try_divide("target", "wished"), F.lit(0.0))), "mix_sources")

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.withColumnRenamed("source", "__source")
        return left.join(right, F.col("source").eqNullSafe(F.col("__source")), "left").drop("__source")

    expected = F.least(F.col("rate") * F.col("__wish"), F.lit(float(max_copies)))
    certain = F.floor(expected + 1e-12)
    odds = expected - certain
    # Random odds over inclusion odds; null for documents that are not drawn.
    order = F.when((odds > 1e-12) & (F.col("size") > 0), F.col("__u") / (1 - F.col("__u")) * (1 - odds) / odds)

    units = join(narrow, sources.select("source", "rate", "rows")).withColumns({"certain": certain, "order": order})
    # Stretches of the order with few documents each: only the one in which a sample ends is sorted.
    stretch = F.floor(F.col("order") / (1 + F.col("order")) * F.ceil(F.col("rows") / _BUCKET_ROWS))
    units = units.withColumn("stretch", stretch)
    certain_words = units.groupBy("source").agg(F.sum(F.col("size") * F.col("certain")).alias("certain_words"))
    drawn_from = store(units.where("order is not null").select("source", "size", "order", "stretch", "certain"), "mix_order")
    gap = (F.col("target") - F.col("certain_words")).alias("gap")
    state = join(sources, certain_words).select("source", gap)

    def draw(rows: DataFrame, state: DataFrame) -> DataFrame:
        """Fill what is missing from ``rows``, pass by pass, until none fits; ``cuts`` tells which were taken."""
        state = store(state.withColumn("cuts", F.array().cast("array<struct<size:long,order:double>>")), "mix_cuts")
        while True:
            filled = store(_longest_fit(join(rows, state).where((F.col("size") <= F.col("gap")) & ~_taken("cuts"))), "mix_filled")
            if filled.isEmpty():
                return state
            cut = F.array(F.struct(F.floor("gap").cast("long").alias("size"), F.col("cut").alias("order")))
            state = store(join(state, filled).select(
                *[c for c in state.columns if c not in ("gap", "cuts")], (F.col("gap") - F.coalesce("filled", F.lit(0))).alias("gap"),
                F.when(F.col("cut").isNull(), F.col("cuts")).otherwise(F.concat("cuts", cut)).alias("cuts")), "mix_cuts")

    state = draw(drawn_from, state).withColumnRenamed("cuts", "first_cuts")
    # Small documents that may be taken once more fill what large ones have left open.
    state = draw(drawn_from.where(F.col("certain") + 2 <= max_copies), state)
    # No document fits any more; one that overshoots by less than what is missing still comes nearer.
    over = F.col("size") - F.col("gap")
    last = join(drawn_from, state).where((over < F.col("gap")) & ~_taken("first_cuts"))
    last = last.groupBy("source").agg(F.min(F.struct(over.alias("over"), "order"))["order"].alias("final"))
    plan = store(join(join(sources, state), last).select("source", "source_size", "target", "rate", "rows", "first_cuts", "cuts", "final"), "mix_plan")

    # The columns of docs travel in a struct, out of the way of the plan's names.
    out = docs.withColumns(drawn).select(F.struct(*docs.columns).alias("doc"), "source", "size", "__wish", "__u")
    out = join(out, plan).withColumn("certain", certain).withColumn("order", order)
    first = _taken("first_cuts") | F.coalesce(F.col("order") == F.col("final"), F.lit(False))
    again = _taken("cuts") & (F.col("certain") + 2 <= max_copies)
    extra = F.when(F.col("order").isNotNull(), first.cast("int") + again.cast("int")).otherwise(0)
    copies = F.when(F.col("size") > 0, F.col("certain") + extra).otherwise(0).cast("int")
    return out.select("doc.*", "size", "source_size", "target", copies.alias("copies"))


def mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
