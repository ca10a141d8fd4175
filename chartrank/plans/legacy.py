"""Legacy CSV history files: scanning, typed import, quarantine and eviction.

The files reach Spark as one row per text line (``history_lines``).  Lines are
split into cells by a quote-aware expression, so the whole import runs as
column expressions; the per-playlist line order (``seq``) comes from a
distributed row number rather than a window over each playlist.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartrank.functions.columns import (
    LEGACY_HEADER,
    integer_text_to_long,
    parse_event_time,
    split_csv_line,
)
from chartrank.operators.eviction import evict_one_pass, evict_per_record, position_owners
from chartrank.operators.ordinal import row_number_within
from chartrank.plans import common
from chartrank.schemas import HISTORY_COLUMNS
from chartrank.session import new_run_dir

CELL_NAMES = ["id_text", "date_time", "title", "artist", "likes", "comments", "streams", "position"]
OWNER_KEYS = ["playlist_id", "position"]


def playlist_of_file(file_name: Column) -> Column:
    """The playlist id: the part of ``history/<playlist_id>/<start>.csv`` after 'history/'."""
    return F.regexp_extract(file_name, r"history/([^/]*)", 1)


def _lines(history_lines: DataFrame) -> DataFrame:
    """Distinct stored lines with their cells split."""
    return history_lines.dropDuplicates(["file_name", "line_no"]).select(
        "file_name",
        "line_no",
        "line",
        playlist_of_file(F.col("file_name")).alias("playlist_id"),
        split_csv_line(F.col("line")).alias("__cells"),
    )


def _cell(i: int) -> Column:
    return F.try_element_at(F.col("__cells"), F.lit(i + 1))


def history_text_scan(history_lines: DataFrame) -> DataFrame:
    """Every non-empty line as eight text cells, exactly as written after unquoting."""
    lines = _lines(history_lines).where(F.col("line") != "")
    numbered = row_number_within(lines, ["playlist_id"], ["file_name", "line_no"], "seq")
    return numbered.select("playlist_id", "seq", *[_cell(i).alias(n) for i, n in enumerate(CELL_NAMES)])


def legacy_history_import(history_lines: DataFrame, columns: list[str] = HISTORY_COLUMNS) -> DataFrame:
    """Typed history rows, one per data line (empty and header lines skipped), or ``columns`` of them.

    Lines are only put in order if their ``seq`` is wanted.
    """
    lines = _lines(history_lines).where((F.col("line") != "") & (F.col("line") != LEGACY_HEADER))
    ordered = "seq" in columns
    numbered = row_number_within(lines, ["playlist_id"], ["file_name", "line_no"], "seq") if ordered else lines.withColumn("seq", F.lit(None).cast("long"))
    text = lambda i: _cell(i)
    keep_text = lambda i: F.when(text(i) != "", text(i))
    return numbered.select(
        "playlist_id",
        "seq",
        integer_text_to_long(text(0)).alias("id"),
        parse_event_time(text(1)).alias("observed_at"),
        keep_text(2).alias("title"),
        keep_text(3).alias("artist"),
        integer_text_to_long(text(4)).alias("likes"),
        integer_text_to_long(text(5)).alias("comments"),
        integer_text_to_long(text(6)).alias("streams"),
        integer_text_to_long(text(7)).try_cast("int").alias("position"),
    ).select(*columns)


def legacy_titles(history_lines: DataFrame) -> DataFrame:
    """The ``title`` of every data line, as the import reads it, without numbering the lines."""
    lines = _lines(history_lines).where((F.col("line") != "") & (F.col("line") != LEGACY_HEADER))
    return lines.select(F.when(_cell(2) != "", _cell(2)).alias("title"))


def _is_int(c: Column) -> Column:
    return F.coalesce(c.rlike(r"\A-?[0-9]+\z"), F.lit(False))


def line_quarantine(history_lines: DataFrame) -> DataFrame:
    """Lines that are not clean data rows, with the first reason that applies."""
    lines = _lines(history_lines)
    n_cells = F.size("__cells")
    optional_int = lambda c: (c == "") | _is_int(c)
    reason = (
        F.when(F.col("line") == "", F.lit("empty"))
        .when(F.col("line") == LEGACY_HEADER, F.lit("header"))
        .when(n_cells != 8, F.lit("cells"))
        .when(~_is_int(_cell(0)), F.lit("bad_id"))
        .when(parse_event_time(_cell(1)).isNull(), F.lit("bad_time"))
        .when(
            ~_is_int(_cell(6)) | ~_is_int(_cell(7)) | ~optional_int(_cell(4)) | ~optional_int(_cell(5)),
            F.lit("bad_number"),
        )
    )
    return lines.select("file_name", "line_no", reason.alias("reason"), "line").where(F.col("reason").isNotNull())


def _timed_text_rows(history_lines: DataFrame) -> DataFrame:
    rows = history_text_scan(history_lines)
    return rows.withColumn("__time", parse_event_time(F.col("date_time")))


def legacy_position_owner(history_lines: DataFrame) -> DataFrame:
    """Owner of every (playlist, position-as-text) group of the legacy files."""
    rows = _timed_text_rows(history_lines)
    owners = position_owners(rows, OWNER_KEYS, time="__time")
    return owners.select("playlist_id", "position", F.col("owner").alias("title"), "since", "since_seq")


def position_takeovers(history_lines: DataFrame) -> DataFrame:
    """Final owner of every (playlist, position-as-text) group and how often a later row took over."""
    changes = position_owners(_timed_text_rows(history_lines), OWNER_KEYS, time="__time", takeovers=True)
    last = F.max_by(F.struct("owner", "since", "since_seq"), "since_seq").alias("last")
    owners = changes.groupBy(*OWNER_KEYS).agg(last, (F.count(F.lit(1)) - 1).alias("takeovers"))
    return owners.select(*OWNER_KEYS, F.col("last.owner").alias("title"), "last.since", "last.since_seq", "takeovers")


def _evicted(history_lines: DataFrame, per_record: bool) -> DataFrame:
    rows = _timed_text_rows(history_lines)
    owners = position_owners(rows, OWNER_KEYS, time="__time")
    evict = evict_per_record if per_record else evict_one_pass
    kept = evict(rows, owners, OWNER_KEYS)
    return kept.select("playlist_id", "seq", "position", "title", "date_time")


def legacy_evict_displaced(history_lines: DataFrame) -> DataFrame:
    """Legacy rows that one-pass eviction keeps (all of each owner's rows)."""
    return _evicted(history_lines, per_record=False)


def legacy_current_tenure(history_lines: DataFrame) -> DataFrame:
    """Legacy rows left by evicting after every appended row."""
    return _evicted(history_lines, per_record=True)


def history_union(legacy: DataFrame, topic: DataFrame) -> DataFrame:
    """Legacy and topic history in one log, duplicates kept, tagged by source."""
    return legacy.select(*HISTORY_COLUMNS).withColumn("source", F.lit("legacy")).unionByName(
        topic.select(*HISTORY_COLUMNS).withColumn("source", F.lit("topic"))
    )


# --- table-level jobs -------------------------------------------------------


def _lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common.table(spark, tables_dir, "history_lines")


def history_text_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_text_scan(_lines_table(spark, tables_dir))


def legacy_history_import_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legacy_history_import(_lines_table(spark, tables_dir))


def legacy_line_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine table (with the raw line) and return its reasons."""
    path = os.path.join(new_run_dir(spark, "legacy_line_rejects"), "quarantine")
    line_quarantine(_lines_table(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("file_name", "line_no", "reason")


def position_owner_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legacy_position_owner(_lines_table(spark, tables_dir))


def evict_displaced_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legacy_evict_displaced(_lines_table(spark, tables_dir))


def current_tenure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legacy_current_tenure(_lines_table(spark, tables_dir))


def history_union_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_union(legacy_history_import(_lines_table(spark, tables_dir)), common.history(spark, tables_dir))


def position_takeovers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owners and takeovers in the lines of slot watchers, most of which watch one position."""
    return position_takeovers(common.table(spark, tables_dir, "slot_lines"))
