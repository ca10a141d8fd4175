"""Conversations from quoted replies.

Replies in mail and forums repeat what they answer in lines that start with
``>``, once per level.  Each quoted passage is normalised and hashed and matched
to the latest earlier message that wrote it, and, where several did, to the
latest that answered the same deeper quotes.  The best match is the message
replied to; following replies back to their first message gives the conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartrank.llm.common import store
from chartrank.operators.ordinal import row_number_within

MARK, FIELD = "\u0001", "\u0002"  # separate passages and their level in an intermediate text


def passages(text: Column) -> Column:
    """The passages of a message as (level, body): runs of lines with equally many ``>``; level 0 is its own text."""
    clean = F.translate(F.coalesce(text, F.lit("")), MARK + FIELD, "")
    prefix = lambda line: F.regexp_extract(line, r"^>[> ]*", 0)
    lines = F.transform(F.split(clean, "\r?\n", -1), lambda line: F.struct(
        (F.length(prefix(line)) - F.length(F.replace(prefix(line), F.lit(">"), F.lit("")))).alias("level"),
        F.substring(line, F.length(prefix(line)) + 1, F.length(line)).alias("body")))
    # A mark wherever the level changes, then one split.  Each line meets the level before it in a second
    # array: looking it up by its place would parse all lines again for every line.
    before = F.concat(F.array(F.lit(-1)), F.transform(lines, lambda x: x["level"]))
    marked = F.zip_with(lines, before, lambda x, level: F.concat(
        F.when(x["level"] == level, F.lit("\n")).otherwise(F.concat(F.lit(MARK), x["level"], F.lit(FIELD))), x["body"]))
    runs = F.slice(F.split(F.array_join(marked, ""), MARK, -1), 2, 2**30)
    return F.transform(runs, lambda r: F.struct(
        F.substring_index(r, FIELD, 1).cast("int").alias("level"), F.substring_index(r, FIELD, -1).alias("body")))


def normalised(body: Column) -> Column:
    """A passage without the marks of wrapping and case, so that quotes compare equal to their source."""
    return F.lower(F.trim(F.regexp_replace(body, r"\s+", " ")))


def own_text(found: Column) -> Column:
    """What the author of a message wrote: its passages of level 0, without empty edges."""
    own = F.transform(F.filter(found, lambda p: p["level"] == 0), lambda p: F.regexp_replace(p["body"], r"^\s+|\s+$", ""))
    return F.array_join(F.filter(own, lambda b: b != ""), "\n")


def _around(passage: Column, at: Column) -> Column:
    """What a passage answers: nothing, the deeper quote next to it, and the two deeper quotes next to it."""
    near = lambda n: F.get(F.col("marks"), (at + n).cast("int"))
    deeper = lambda n: F.when(near(n)["level"] > passage["level"], near(n)["hash"])
    side = lambda n: F.array(F.lit(""), deeper(n), F.concat(deeper(n), deeper(2 * n)))
    return F.array_compact(F.when(deeper(-1).isNotNull(), side(-1)).otherwise(side(1)))


def _units(found: DataFrame) -> DataFrame:
    """A key for every passage and each of its lines, as quotes may be partial, alone and with what it answers.

    Returns message_id, level, key, the characters and how many deeper quotes the key covers.
    """
    rows = found.select("message_id", F.inline(F.transform("passages", lambda p, i: F.struct(
        p["level"].alias("level"), p["body"].alias("body"), _around(p, i).alias("around")))))
    lines = F.when(F.col("body").contains("\n"), F.split("body", "\n")).otherwise(F.array().cast("array<string>"))
    rows = rows.select("message_id", "level", "around", F.explode(F.concat(F.array("body"), lines)).alias("unit"))
    rows = rows.withColumn("unit", normalised(F.col("unit"))).where("unit <> ''")
    rows = rows.select("message_id", "level", "unit", F.posexplode("around").alias("deeper", "answered"))
    key = F.unhex(F.md5(F.concat("answered", F.lit(FIELD), "unit")))
    return rows.select("message_id", "level", key.alias("key"), F.length("unit").alias("chars"), "deeper")


def _with_origins(units: DataFrame) -> DataFrame:
    """The quoted units with ``origin``, the latest earlier message that wrote the same.

    Ranges of (key, message) keep a passage that very many messages share from
    gathering in one task; each range learns the last writer before it.
    """
    ranged = units.repartitionByRange("key", "message_id", F.desc("level"))
    ranged = store(ranged.withColumn("part", F.spark_partition_id()), "quotes")
    writer = F.when(F.col("level") == 0, F.col("message_id"))
    split = ranged.groupBy("part").agg(F.min("key").alias("key")).select("key").distinct()
    last = ranged.join(F.broadcast(split), "key").groupBy("key", "part").agg(F.max(writer).alias("last"))
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    last = last.select("key", "part", F.max("last").over(before).alias("carried")).where("carried is not null")
    earlier = Window.partitionBy("key", "part").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    near = ranged.withColumn("near", F.max(writer).over(earlier)).where("level > 0")
    found = near.join(F.broadcast(last), ["key", "part"], "left").withColumn("origin", F.coalesce("near", "carried"))
    return found.where("origin is not null")


def link_quotes(messages: DataFrame) -> DataFrame:
    """Order ``messages`` (message_id, text) into conversations.

    Ids are whole numbers that rise with time, so a reply has a larger id than
    what it quotes.  Returns message_id, parent_id (the message replied to, or
    null), conversation_id (the first message), turn (from 1, every reply after
    its parent) and text without quotes.  The parent is the origin of the least
    nested quotes that have one; of several the one that also answered the same
    deeper quotes, then the one with most quoted characters, then the latest.
    Of earlier messages that wrote the same passage the latest counts.  Rows that repeat an id keep the largest
    text; null ids are left out; null texts are empty.
    """
    # One row for each id before anything else, with its passages parsed once.
    found = messages.where("message_id is not null").groupBy("message_id").agg(F.max("text").alias("text"))
    found = found.select("message_id", passages(F.col("text")).alias("passages"))
    marks = F.transform("passages", lambda p: F.struct(p["level"].alias("level"), F.md5(normalised(p["body"])).alias("hash")))
    found = store(found.withColumn("marks", marks), "messages")
    votes = _with_origins(_units(found)).groupBy("message_id", "level", "origin").agg(
        F.max("deeper").alias("deeper"), F.sum("chars").alias("chars"))
    replies = votes.groupBy("message_id").agg(
        F.max(F.struct(-F.col("level"), "deeper", "chars", "origin"))["origin"].alias("parent_id"))
    replies = store(replies, "replies")

    # Follow the replies back, twice as far in each pass; those that have reached a first message rest.
    replied = replies.select(F.col("message_id").alias("root"), F.lit(False).alias("first"))
    roots = replies.select("message_id", F.col("parent_id").alias("root")).join(replied, "root", "left")
    roots = store(roots.select("message_id", "root", F.coalesce("first", F.lit(True)).alias("first")), "roots")
    while not roots.where("not first").isEmpty():
        above = roots.select(F.col("message_id").alias("root"), F.col("root").alias("further"), F.col("first").alias("ends"))
        moved = roots.where("not first").join(above, "root").select("message_id", F.col("further").alias("root"), F.col("ends").alias("first"))
        roots = store(roots.where("first").unionByName(moved), "roots")

    linked = found.select("message_id", own_text(F.col("passages")).alias("text")).join(replies, "message_id", "left")
    linked = linked.join(roots.select("message_id", "root"), "message_id", "left")
    conversations = linked.select("message_id", F.coalesce("root", "message_id").alias("conversation_id"))
    turns = row_number_within(conversations, ["conversation_id"], ["message_id"], "turn")
    return linked.join(turns, "message_id").select("message_id", "parent_id", "conversation_id", "turn", "text")
