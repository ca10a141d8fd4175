"""Scalar column expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and works unchanged in batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of the event time text written by pollers and the legacy consumer.
# Single letters accept unpadded fields, e.g. 2025-9-3 7:5:1.
EVENT_TIME_PATTERN = "yyyy-M-d H:m:s"
# Output layout of times in documents, CSV files and console lines.
TIME_TEXT_PATTERN = "yyyy-MM-dd HH:mm:ss"
# Separator between artist and song in a video title.
ARTIST_SEPARATOR = " - "
# Header line of the legacy eight-column history files.
LEGACY_HEADER = "Id,DateTime,Title,Artist,Likes,Comments,Streams,Position"

_QUOTED = '"[^"]*+(?:""[^"]*+)*+'  # a quoted cell up to its closing quote


def comma_to_dash(c: Column) -> Column:
    """Every comma becomes a dash, as the history store has always done; nothing is trimmed."""
    return F.translate(c, ",", "-")


def artist_from_title(title: Column) -> Column:
    """Text before the first ' - ', or the whole title when there is none."""
    return F.substring_index(title, ARTIST_SEPARATOR, 1)


def parse_event_time(text: Column) -> Column:
    """Parse yyyy-M-d H:m:s as a UTC instant; NULL for anything invalid.

    The explicit offset makes the result independent of the session time zone.
    """
    return F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit(EVENT_TIME_PATTERN + "XXX"))


def digits_to_long(text: Column) -> Column:
    """A string of ASCII decimal digits as BIGINT; NULL otherwise or on overflow."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def integer_text_to_long(text: Column) -> Column:
    """An optionally signed decimal integer as BIGINT; NULL otherwise or on overflow."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The instant cut down to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def cut_to_second(ts: Column) -> Column:
    """The instant cut down to the whole second."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(1_000_000)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two instants in seconds as DOUBLE, microsecond precise."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def time_text(ts: Column) -> Column:
    """yyyy-MM-dd HH:mm:ss in the session zone (the jobs pin it to UTC)."""
    return F.date_format(ts, TIME_TEXT_PATTERN)


def r2_label(r2: Column) -> Column:
    """'NaN' for an undefined R-squared, else the value half-up to six decimals."""
    return F.when(r2.isNull() | F.isnan(r2), F.lit("NaN")).otherwise(
        F.format_string("%.6f", F.round(r2, 6))
    )


def legacy_csv_cell(c: Column) -> Column:
    """Cell of the legacy layout: null and empty text are empty; a cell with a comma,
    quote or line break is quoted, with inner quotes doubled."""
    text = c.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(text.rlike('[,"\r\n]'), quoted).otherwise(text)


def split_csv_line(line: Column) -> Column:
    """Split one CSV record into its unquoted cells (ARRAY<STRING>).

    Cells are separated by commas; a cell that starts with a double quote runs to
    its closing quote and may hold commas; a doubled quote inside it is one quote,
    and text after the closing quote belongs to the cell.  Empty cells stay empty
    strings; an unterminated quoted cell runs to the end.
    """
    # A comma before every cell, and no backtracking into cells however long they are.
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_QUOTED}\"?[^,]*+|[^,]*+)"), F.lit(1))
    part = lambda cell, i: F.regexp_extract(cell, rf'(?s)^"({_QUOTED[1:]})"?(.*)$', i)
    return F.transform(
        raw,
        lambda cell: F.when(
            cell.startswith('"'), F.concat(F.replace(part(cell, 1), F.lit('""'), F.lit('"')), part(cell, 2))
        ).otherwise(cell),
    )
