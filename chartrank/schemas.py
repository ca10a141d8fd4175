"""Column layouts shared across jobs."""

from __future__ import annotations

# The typed history: one row per accepted snapshot, keyed by (playlist_id, seq).
HISTORY_COLUMNS = [
    "playlist_id",
    "seq",
    "id",
    "observed_at",
    "title",
    "artist",
    "likes",
    "comments",
    "streams",
    "position",
]

HISTORY_DDL = (
    "playlist_id STRING, seq BIGINT, id BIGINT, observed_at TIMESTAMP, title STRING, "
    "artist STRING, likes BIGINT, comments BIGINT, streams BIGINT, position INT"
)

# The topic envelope as it lands from the message bus.
MESSAGE_DDL = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)

# Text cells of a legacy history line, before any typing.
TEXT_HISTORY_COLUMNS = [
    "playlist_id",
    "seq",
    "id_text",
    "date_time",
    "title",
    "artist",
    "likes",
    "comments",
    "streams",
    "position",
]
