"""Streaming jobs over the stored topic table, each drained with ``availableNow``.

Every job reads the landed messages as a file stream, keeps its checkpoint and
outputs in a fresh folder under the shared working folder, and returns the
resulting table as read back.  Jobs that must survive restarts are run twice
against the same checkpoint; the second run resumes and adds nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartrank.functions.columns import utc_day
from chartrank.operators.decode import accepted_messages, to_history
from chartrank.operators.eviction import evict_per_record, position_owners
from chartrank.operators.versioned import VersionedTable
from chartrank.plans.exports import prediction_documents
from chartrank.plans.legacy import legacy_history_import
from chartrank.plans.models import rank_prediction, scoring_models
from chartrank.schemas import HISTORY_COLUMNS, MESSAGE_DDL
from chartrank.session import ensure_utc, new_run_dir
from chartrank.sources import search_index
from chartrank.sources.tables import read_table, table_path
from chartrank.streaming import activity, archive, changes, dedupe, dual_sink, heavy_hitters, ingest, live_scoring, publisher, relay, sessions, state
from chartrank.streaming.sources import landed_stream

OWNER_KEYS = ["playlist_id", "position"]
FILES_PER_BATCH = 64  # bounds what one micro-batch holds, also in the first run over a large table
REPLAY_FILES_PER_BATCH = 8
FOLDED_COLUMNS = [*OWNER_KEYS, "seq", "title", "observed_at"]  # what the fold of position owners reads
DAY_FILES = 16  # files that a day's rows are spread over, and tasks that write them


def _source(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return landed_stream(spark, table_path(tables_dir, "chart_messages"), max_files_per_trigger=FILES_PER_BATCH)


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.parquet(table_path(tables_dir, "chart_messages"))


def ingest_history(spark: SparkSession, tables_dir: str, consumer_clock: bool = False) -> tuple[str, str]:
    """Drain the topic into history and rejects tables, stop, and resume once."""
    run = new_run_dir(spark, "stream_ingest")
    hist, rej, ckpt = (os.path.join(run, p) for p in ("history", "rejects", "checkpoint"))
    for _ in range(2):
        ingest.start_ingest(_source(spark, tables_dir), hist, rej, ckpt, consumer_clock=consumer_clock)
    return hist, rej


def stream_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    hist, _ = ingest_history(spark, tables_dir)
    return ingest.read_history(spark, hist)


def stream_ingest_consumer_clock_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History stamped with the consumer's clock; the producer time is kept beside it."""
    hist, _ = ingest_history(spark, tables_dir, consumer_clock=True)
    return spark.read.parquet(hist).select(*HISTORY_COLUMNS, "event_observed_at")


def stream_position_owner_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_position_owner")
    table = VersionedTable(spark, os.path.join(run, "owners"), OWNER_KEYS)
    for _ in range(2):
        state.start_owner_stream(_source(spark, tables_dir), table, os.path.join(run, "log"), os.path.join(run, "checkpoint"))
    return table.read().select("playlist_id", "position", F.col("owner").alias("title"), "since", "since_seq")


def stream_owner_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every takeover of a chart position, as the stream reported it."""
    run = new_run_dir(spark, "stream_owner_changes")
    out = os.path.join(run, "changes")
    for _ in range(2):
        changes.start_owner_changes(_source(spark, tables_dir), out, os.path.join(run, "checkpoint"))
    return changes.read_changes(spark, out)


def stream_poll_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls written as they closed; the end of the table closes the last ones after a restart."""
    run = new_run_dir(spark, "stream_poll_sessions")
    polls, late, ends, checkpoint = (os.path.join(run, p) for p in ("polls", "late", "ends", "checkpoint"))
    spark.createDataFrame([], MESSAGE_DDL).write.parquet(ends)
    for _ in range(2):
        messages = _source(spark, tables_dir).unionByName(landed_stream(spark, ends))
        sessions.start_poll_sessions(messages, polls, late, checkpoint)
        sessions.end_marker(spark, ends)
    return sessions.read_polls(spark, polls)


def stream_poll_publisher_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish polls as their responses stream in; the end of both tables settles the last ones after a restart."""
    ensure_utc(spark)
    run = new_run_dir(spark, "stream_poll_publisher")
    names = ("playlist_responses", "video_responses")
    ends = [os.path.join(run, "ends", name) for name in names]
    schemas = [read_table(spark, tables_dir, name).schema for name in names]
    for end, schema in zip(ends, schemas):
        spark.createDataFrame([], schema).write.parquet(end)
    for _ in range(2):
        playlists, videos = (
            landed_stream(spark, table_path(tables_dir, name), FILES_PER_BATCH, schema).unionByName(landed_stream(spark, end, schema=schema))
            for name, end, schema in zip(names, ends, schemas))
        publisher.start_poll_publisher(playlists, videos, run, os.path.join(run, "checkpoint"))
        for end, schema in zip(ends, schemas):
            publisher.end_marker(spark, end, schema)
    return publisher.read_ledger(spark, run)


def stream_current_chart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_current_chart")
    table = VersionedTable(spark, os.path.join(run, "chart"), OWNER_KEYS)
    for _ in range(2):
        state.start_current_chart(_source(spark, tables_dir), table, os.path.join(run, "checkpoint"))
    return table.read().select(
        "playlist_id", "position", "seq", "title", "artist", "streams", "likes", "comments", "observed_at"
    )


def stream_dedupe_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_dedupe")
    out = os.path.join(run, "messages")
    for _ in range(2):
        dedupe.start_dedupe(_source(spark, tables_dir), out, os.path.join(run, "checkpoint"))
    return dedupe.read_deduped(spark, out)


def stream_hourly_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_hourly_activity")
    log, out, ckpt = (os.path.join(run, p) for p in ("log", "windows", "checkpoint"))
    for _ in range(2):
        activity.start_hourly_activity(_source(spark, tables_dir), log, out, ckpt)
    return activity.read_hours(spark, out, activity.HOURLY_DDL)


def stream_event_time_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_event_time_windows")
    log, out, ckpt = (os.path.join(run, p) for p in ("log", "windows", "checkpoint"))
    activity.start_event_time_windows(_source(spark, tables_dir), log, out, ckpt)
    return activity.read_hours(spark, out, activity.EVENT_DDL)


def approx_top_titles_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "approx_top_titles")
    path = os.path.join(run, "summary")
    for _ in range(2):
        heavy_hitters.start_heavy_hitters(_source(spark, tables_dir), path, os.path.join(run, "checkpoint"))
    return heavy_hitters.report(spark, path)


def relay_forward_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "relay_forward")
    topic = os.path.join(run, "topic")
    relay.start_relay(_source(spark, tables_dir), topic, os.path.join(run, "metrics"), os.path.join(run, "checkpoint"))
    return relay.read_forwarded(spark, topic)


def stream_dual_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_dual_sink")
    for _ in range(2):
        dual_sink.start_dual_sink(_source(spark, tables_dir), run, os.path.join(run, "checkpoint"))
    return dual_sink.dual_sink_result(spark, run)


def stream_live_scoring_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the models on the legacy history, store them, then score the topic as it streams in."""
    run = new_run_dir(spark, "stream_live_scoring")
    fitted = os.path.join(run, "models")
    scoring_models(legacy_history_import(read_table(spark, tables_dir, "history_lines"))).write.parquet(fitted)
    for _ in range(2):
        live_scoring.start_live_scoring(_source(spark, tables_dir), fitted, run, os.path.join(run, "checkpoint"))
    return live_scoring.read_scores(spark, run)


def topic_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the topic, rebuild the history from the archive, and list what the archive holds."""
    run = new_run_dir(spark, "topic_archive")
    for _ in range(2):
        archive.start_archive(_source(spark, tables_dir), os.path.join(run, "archive"), os.path.join(run, "checkpoint"))
    archived = archive.read_archive(spark, os.path.join(run, "archive"))
    replay_archive(archived, run)
    return archive.contents(archived)


def replay_archive(archived: DataFrame, root: str) -> DataFrame:
    """The history ingested anew from archived messages, in many micro-batches by arrival day."""
    spark = archived.sparkSession
    landing, history, rejects, checkpoint = (os.path.join(root, f"replay_{p}") for p in ("landing", "history", "rejects", "checkpoint"))
    archive.land_again(archived, landing)
    ingest.start_ingest(landed_stream(spark, landing, max_files_per_trigger=REPLAY_FILES_PER_BATCH), history, rejects, checkpoint)
    return ingest.read_history(spark, history)


def retrain_from_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the topic into the history, evict per record as the live consumer
    would, store that as a new history version, and refit the predictions."""
    hist, _ = ingest_history(spark, tables_dir)
    run = new_run_dir(spark, "retrain_from_history")
    versions = VersionedTable(spark, os.path.join(run, "history"), ["playlist_id", "seq"])
    history = ingest.read_history(spark, hist)
    owners = position_owners(history, OWNER_KEYS, time="observed_at")
    versions.write(evict_per_record(history, owners, OWNER_KEYS), version=1)
    predictions = rank_prediction(versions.read(1))
    docs = prediction_documents(predictions)
    search_index.export(docs, os.path.join(run, "index"), search_index.PREDICTION_INDEX)
    return predictions


def position_owner_merge(spark: SparkSession, messages: DataFrame, table: VersionedTable) -> DataFrame:
    """Apply the history day by day (UTC day of arrival) to a saved owner table.

    Each day's fold resumes from the table left by the previous day; the day
    number is the table version, so re-applying a day rewrites the same version.
    The history is stored by day first, so each day reads its own rows only.
    """
    path = os.path.join(new_run_dir(spark, "history_by_day"), "rows")
    accepted = accepted_messages(messages, "timestamp", columns=FOLDED_COLUMNS)
    rows = to_history(accepted.withColumn("day", utc_day(F.col("timestamp"))), FOLDED_COLUMNS, "day")
    rows.repartition("day", F.pmod("seq", F.lit(DAY_FILES))).write.partitionBy("day").parquet(path)
    stored = spark.read.schema(rows.schema).parquet(path)
    days = [r[0] for r in stored.select("day").distinct().orderBy("day").collect()]
    for i, day in enumerate([*days, *days[-1:]], start=1):
        apply_day(table, stored.where(F.col("day") == F.lit(day)).drop("day"), min(i, len(days)))
    return table.read()


def apply_day(table: VersionedTable, rows: DataFrame, version: int) -> None:
    prev_v = table.latest(before=version)
    prev = table.read(prev_v) if prev_v is not None else None
    table.write(position_owners(rows, OWNER_KEYS, time="observed_at", initial=prev), version)


def position_owner_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "position_owner_merge")
    table = VersionedTable(spark, os.path.join(run, "owners"), OWNER_KEYS)
    out = position_owner_merge(spark, _messages(spark, tables_dir), table)
    return out.select("playlist_id", "position", F.col("owner").alias("title"), "since", "since_seq")
