"""Decoding of topic messages into typed snapshot events.

A message body is parsed once into a VARIANT; every field is then read from
that binary form, so the JSON text is scanned a single time per message.

Rules:
  * a message needs a key (the playlist id) and a body that is one JSON object
    in which no key repeats: which of two values counts would depend on the reader;
  * ``title`` must be present and not null;
  * counters (likes, comments, streams) accept a JSON integer or a string of
    decimal digits, anything else is NULL; a NULL ``streams`` rejects the message;
  * ``position`` must be a JSON integer that fits INT;
  * ``id`` is kept only when it is a JSON integer;
  * extra keys (relay fields such as ``@timestamp`` and ``@version``) are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartrank.functions.columns import comma_to_dash, digits_to_long, parse_event_time
from chartrank.schemas import HISTORY_COLUMNS

# Reject reasons, in the order they are tested.
REJECT_REASONS = ["no_key", "bad_json", "no_title", "bad_streams", "bad_position"]


# Columns of a decoded message.
DECODED = [
    "partition", "offset", "timestamp", "playlist_id", "value_text", "id", "date_time", "observed_at", "raw_title",
    "raw_artist", "title", "artist", "likes", "comments", "streams", "position", "reason",
]


# Follows a body in the array it is parsed in: it is only found there if the body is one whole value.
BODY_END = "end of the message body"


def parsed_body(text: Column) -> Column:
    """The body as element 0 of a VARIANT array; NULL if it is not JSON."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{BODY_END}"]')))


def is_one_object(parsed: str, text: Column) -> Column:
    """Whether the body parsed into column ``parsed`` is a single JSON object with nothing after it."""
    end = F.expr(f"try_variant_get({parsed}, '$[1]', 'string')")
    return F.coalesce(end == BODY_END, F.lit(False)) & text.rlike(r"^\s*\{")


def _json_type(name: str) -> Column:
    """Variant type name of a top-level field: BIGINT, STRING, DECIMAL(..), VOID, ... or NULL if absent."""
    return F.expr(f"schema_of_variant(variant_get(__p, '$[0].{name}'))")


def _typed(name: str, sql_type: str) -> Column:
    return F.expr(f"try_variant_get(__p, '$[0].{name}', '{sql_type}')")


def _counter(name: str) -> Column:
    """JSON integer, or JSON string of decimal digits, as BIGINT; else NULL."""
    t = _json_type(name)
    return F.when(t == "BIGINT", _typed(name, "bigint")).when(
        t == "STRING", digits_to_long(_typed(name, "string"))
    )


def _integer(name: str, sql_type: str) -> Column:
    """A JSON integer token that fits ``sql_type``; else NULL."""
    return F.when(_json_type(name) == "BIGINT", _typed(name, sql_type))


def decode_messages(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Decode every message; ``reason`` is NULL for accepted ones.

    With ``columns`` only those and ``reason`` are decoded.

    Output columns: partition, offset, timestamp, playlist_id, value_text,
    id, date_time, observed_at, raw_title, raw_artist, title, artist,
    likes, comments, streams, position, reason.
    """
    text = F.col("value").cast("string")
    staged = messages.select(
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("playlist_id"),
        text.alias("value_text"),
        parsed_body(text).alias("__p"),
    ).withColumn(
        "__object", is_one_object("__p", F.col("value_text"))
    )
    fields = staged.select(
        "partition",
        "offset",
        "timestamp",
        "playlist_id",
        "value_text",
        "__object",
        _integer("id", "bigint").alias("id"),
        _typed("dateTime", "string").alias("date_time"),
        _typed("title", "string").alias("raw_title"),
        _typed("artist", "string").alias("raw_artist"),
        _counter("likes").alias("likes"),
        _counter("comments").alias("comments"),
        _counter("streams").alias("streams"),
        _integer("position", "int").alias("position"),
    )
    reason = (
        F.when(F.col("playlist_id").isNull(), F.lit("no_key"))
        .when(~F.col("__object"), F.lit("bad_json"))
        .when(F.col("raw_title").isNull(), F.lit("no_title"))
        .when(F.col("streams").isNull(), F.lit("bad_streams"))
        .when(F.col("position").isNull(), F.lit("bad_position"))
    )
    out = [
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp"),
        F.col("playlist_id"),
        F.col("value_text"),
        F.col("id"),
        F.col("date_time"),
        parse_event_time(F.col("date_time")).alias("observed_at"),
        F.col("raw_title"),
        F.col("raw_artist"),
        comma_to_dash(F.col("raw_title")).alias("title"),
        comma_to_dash(F.col("raw_artist")).alias("artist"),
        F.col("likes"),
        F.col("comments"),
        F.col("streams"),
        F.col("position"),
        reason.alias("reason"),
    ]
    if columns is not None:
        named = dict(zip(DECODED, out))
        out = [named[c] for c in dict.fromkeys([*columns, "reason"])]
    # Emitting the decoded row through a one-element generator keeps filters on
    # decoded fields above it, so each body is parsed exactly once.
    return fields.select(F.inline(F.array(F.struct(*out))))


def distinct_messages(decoded: DataFrame) -> DataFrame:
    """One row per (partition, offset).

    Landed copies of a message are identical rows, so a plain DISTINCT removes
    them; it runs as a hash aggregation with map-side combining.
    """
    return decoded.distinct()


def accepted_messages(messages: DataFrame, *extra: str, columns: list[str] | None = None) -> DataFrame:
    """Accepted messages, one per (partition, offset), with the history columns
    plus ``partition``, ``offset`` and any ``extra`` decoded columns.

    ``columns`` names the history columns that are needed, if not all: only
    those are decoded and shuffled.
    """
    history = HISTORY_COLUMNS if columns is None else columns
    cols = list(dict.fromkeys(["partition", "offset", *(c for c in history if c != "seq"), *extra]))
    decoded = decode_messages(messages, cols).where(F.col("reason").isNull())
    return distinct_messages(decoded.select(*cols))


def to_history(accepted: DataFrame, columns: list[str] | None = None, *extra: str) -> DataFrame:
    """History layout from accepted messages, or ``columns`` of it: seq is the topic offset.  ``extra`` columns are kept."""
    wanted = [c for c in HISTORY_COLUMNS if columns is None or c in columns]
    return accepted.select(*[F.col("offset").alias("seq") if c == "seq" else F.col(c) for c in wanted], *extra)


def topic_history(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The typed history of a topic, or ``columns`` of it: one row per accepted message."""
    return to_history(accepted_messages(messages, columns=columns), columns)


def message_rejects(messages: DataFrame) -> DataFrame:
    """One row per distinct rejected message: partition, offset, reason, raw body,
    playlist id (key text) and broker timestamp."""
    needed = ["partition", "offset", "value_text", "playlist_id", "timestamp"]
    decoded = decode_messages(messages, needed).where(F.col("reason").isNotNull())
    return distinct_messages(
        decoded.select(
            "partition",
            "offset",
            "reason",
            F.col("value_text").alias("raw"),
            "playlist_id",
            "timestamp",
        )
    )
