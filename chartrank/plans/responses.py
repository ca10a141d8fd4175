"""Stored API responses: playlist polls and per-video statistics.

Each stored playlist response lists up to a page of videos in chart order;
each listed video was fetched for its statistics.  Items are exploded with
their array index (the chart position), joined to the earliest matching video
fetch on (video_id, polled_at), and turned into snapshot events; items that
cannot be charted come out as rejects with a reason.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartrank.functions.columns import artist_from_title, cut_to_second, digits_to_long, time_text
from chartrank.plans import common
from chartrank.schemas import HISTORY_COLUMNS
from chartrank.session import new_run_dir

# Positions considered per poll: the page size the poller requested at most.
MAX_POSITIONS = 100
# Items shown by the playlist preview, as in the original demo.
TOP_N = 5
# Upper bound of the deterministic jitter added to fetch milliseconds in snapshot ids.
ID_JITTER = 10_000

UNAVAILABLE_REASONS = ["no_snippet", "no_response", "removed_video", "no_streams"]


def distinct_playlist_responses(playlist_responses: DataFrame) -> DataFrame:
    """Stored copies of a response are identical: one row per (playlist_id, polled_at)."""
    return playlist_responses.dropDuplicates(["playlist_id", "polled_at"])


def distinct_video_responses(video_responses: DataFrame) -> DataFrame:
    """One row per (video_id, polled_at, fetched_at)."""
    return video_responses.dropDuplicates(["video_id", "polled_at", "fetched_at"])


def playlist_items(playlist_responses: DataFrame, max_positions: int = MAX_POSITIONS) -> DataFrame:
    """One row per listed item up to ``max_positions``, position = 1-based array index."""
    resp = distinct_playlist_responses(playlist_responses)
    items = resp.select(
        "playlist_id", "polled_at", F.posexplode(F.slice("items", 1, max_positions)).alias("__pos", "__item")
    )
    return items.select(
        "playlist_id",
        "polled_at",
        (F.col("__pos") + 1).alias("position"),
        F.col("__item.snippet.resourceId.videoId").alias("video_id"),
        F.col("__item.snippet.title").alias("title"),
        F.col("__item.snippet").isNotNull().alias("__has_snippet"),
    )


def earliest_fetches(video_responses: DataFrame) -> DataFrame:
    """Per (video_id, polled_at), the earliest fetch: its time and first item's fields.

    Stored copies of a fetch are identical, so the earliest is the same with them.
    """
    item = F.try_element_at(F.col("items"), F.lit(1))
    fields = F.struct(
        "fetched_at",
        (F.size("items") > 0).alias("__has_items"),
        item.snippet.title.alias("video_title"),
        item.statistics.viewCount.alias("view_count"),
        item.statistics.likeCount.alias("like_count"),
        item.statistics.commentCount.alias("comment_count"),
    )
    first = F.min_by(fields, F.col("fetched_at")).alias("__f")
    return video_responses.groupBy("video_id", "polled_at").agg(first).select("video_id", "polled_at", "__f.*")


def _matched(playlist_responses: DataFrame, video_responses: DataFrame) -> DataFrame:
    items = playlist_items(playlist_responses)
    fetches = earliest_fetches(video_responses)
    return items.join(fetches, ["video_id", "polled_at"], "left")


def _reason() -> Column:
    return (
        F.when(~F.col("__has_snippet") | F.col("video_id").isNull(), F.lit("no_snippet"))
        .when(F.col("fetched_at").isNull(), F.lit("no_response"))
        .when(~F.col("__has_items"), F.lit("removed_video"))
        .when(digits_to_long(F.col("view_count")).isNull(), F.lit("no_streams"))
    )


def snapshot_id(fetched_at: Column, video_id: Column) -> Column:
    """Epoch milliseconds of the fetch plus a deterministic jitter; not unique."""
    return F.unix_millis(fetched_at) + F.pmod(F.xxhash64(video_id), F.lit(ID_JITTER))


def poll_snapshot_events(playlist_responses: DataFrame, video_responses: DataFrame) -> DataFrame:
    """One snapshot event per chartable listed video, in the history layout."""
    return events_of(_matched(playlist_responses, video_responses))


def events_of(matched: DataFrame) -> DataFrame:
    """The snapshot events of listed items that have been matched to their fetches."""
    return matched.where(_reason().isNull()).select(
        "playlist_id",
        (F.unix_micros("polled_at") * 1000 + F.col("position")).alias("seq"),
        snapshot_id(F.col("fetched_at"), F.col("video_id")).alias("id"),
        cut_to_second(F.col("fetched_at")).alias("observed_at"),
        "title",
        artist_from_title(F.col("video_title")).alias("artist"),
        digits_to_long(F.col("like_count")).alias("likes"),
        digits_to_long(F.col("comment_count")).alias("comments"),
        digits_to_long(F.col("view_count")).alias("streams"),
        F.col("position").cast("int").alias("position"),
    )


def unavailable_items(playlist_responses: DataFrame, video_responses: DataFrame) -> DataFrame:
    """Listed items (positions 1..100) that produced no snapshot event, with the reason."""
    return unavailable_of(_matched(playlist_responses, video_responses))


def unavailable_of(matched: DataFrame) -> DataFrame:
    """The listed items that make no event, with the reason."""
    return matched.withColumn("reason", _reason()).where(F.col("reason").isNotNull()).select(
        "playlist_id", "polled_at", F.col("position").cast("int").alias("position"), "video_id", "reason"
    )


def report_line(events: DataFrame) -> DataFrame:
    """Console summary line of each snapshot event; a NULL counter reads None."""
    txt = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("None"))
    line = F.concat(
        F.coalesce(F.col("title"), F.lit("None")),
        F.lit(" - Likes: "), txt("likes"),
        F.lit(" - Comments: "), txt("comments"),
        F.lit(" - Number of streams: "), txt("streams"),
        F.lit(" - Position: "), txt("position"),
    )
    return events.select("playlist_id", "seq", line.alias("line"))


def snapshot_message(events: DataFrame) -> DataFrame:
    """Each event as a topic message: key = playlist id, value = the JSON event.

    Counters travel as strings of digits (or null), the time as
    yyyy-MM-dd HH:mm:ss and the position as a JSON integer; no key is omitted.
    """
    value = F.to_json(
        F.struct(
            F.col("id"),
            time_text(F.col("observed_at")).alias("dateTime"),
            F.col("title"),
            F.col("artist"),
            F.col("likes").cast("string").alias("likes"),
            F.col("comments").cast("string").alias("comments"),
            F.col("streams").cast("string").alias("streams"),
            F.col("position"),
        ),
        {"ignoreNullFields": "false"},
    )
    return events.select("playlist_id", "seq", F.col("playlist_id").alias("key"), value.alias("value"))


def playlist_top_n(playlist_responses: DataFrame, n: int = TOP_N) -> DataFrame:
    """The first ``n`` items of every stored response, as listed."""
    items = playlist_items(playlist_responses, max_positions=n)
    return items.select("playlist_id", "polled_at", F.col("position").cast("int").alias("position"), "video_id", "title")


def title_mismatch_report(playlist_responses: DataFrame, video_responses: DataFrame) -> DataFrame:
    """Videos whose own title differs from the title the playlist lists."""
    items = playlist_items(playlist_responses, max_positions=2_147_483_647).where(F.col("__has_snippet"))
    v = distinct_video_responses(video_responses).where(F.size("items") > 0).select(
        "video_id", "polled_at", F.try_element_at("items", F.lit(1)).snippet.title.alias("video_title")
    )
    pairs = items.join(v, ["video_id", "polled_at"]).where(~F.col("title").eqNullSafe(F.col("video_title")))
    return pairs.groupBy("video_id", F.col("title").alias("item_title"), "video_title").agg(
        F.count_distinct("polled_at").alias("polls")
    )


def truncated_responses(playlist_responses: DataFrame) -> DataFrame:
    """Per playlist: stored responses, those with unfetched further pages, and empty ones."""
    resp = distinct_playlist_responses(playlist_responses)
    return resp.groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("next_page_token").isNotNull()).alias("truncated"),
        F.count_if(F.size("items") == 0).alias("empty"),
    )


def _video_rows(video_responses: DataFrame) -> DataFrame:
    v = distinct_video_responses(video_responses).where(F.size("items") > 0)
    item = F.try_element_at(F.col("items"), F.lit(1))
    return v.select(
        "video_id",
        "fetched_at",
        item.snippet.title.alias("title"),
        item.snippet.channelTitle.alias("channel"),
        digits_to_long(item.statistics.viewCount).alias("views"),
        digits_to_long(item.statistics.likeCount).alias("likes"),
        digits_to_long(item.statistics.commentCount).alias("comments"),
    )


def video_dimension(video_responses: DataFrame) -> DataFrame:
    """Latest title and counters of every video, with its number of distinct fetches."""
    rows = _video_rows(video_responses)
    latest = F.max_by(F.struct("fetched_at", "title", "channel", "views", "likes", "comments"), F.col("fetched_at"))
    agg = rows.groupBy("video_id").agg(latest.alias("__l"), F.count_distinct("fetched_at").alias("fetches"))
    return agg.select(
        "video_id",
        *[F.col(f"__l.{c}").alias(c) for c in ["fetched_at", "title", "channel", "views", "likes", "comments"]],
        "fetches",
    )


def video_view_velocity(video_responses: DataFrame) -> DataFrame:
    """View growth per hour between a video's consecutive fetches."""
    rows = _video_rows(video_responses).where(F.col("views").isNotNull())
    w = Window.partitionBy("video_id").orderBy("fetched_at")
    prev = rows.select(
        "video_id",
        "fetched_at",
        "views",
        F.lag("fetched_at").over(w).alias("prev_fetched_at"),
        F.lag("views").over(w).alias("__prev_views"),
    ).where(F.col("prev_fetched_at").isNotNull())
    hours = (F.unix_micros("fetched_at") - F.unix_micros("prev_fetched_at")) / F.lit(3_600_000_000.0)
    delta = F.col("views") - F.col("__prev_views")
    return prev.select(
        "video_id",
        "fetched_at",
        "prev_fetched_at",
        delta.alias("delta_views"),
        hours.alias("hours"),
        F.when(hours != 0, delta / hours).alias("per_hour"),
    )


# --- table-level jobs -------------------------------------------------------


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return common.table(spark, tables_dir, "playlist_responses"), common.table(spark, tables_dir, "video_responses")


def poll_snapshot_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the events and the reject output next to each other; return the events."""
    p, v = _tables(spark, tables_dir)
    out = new_run_dir(spark, "poll_snapshot_events")
    poll_snapshot_events(p, v).write.mode("overwrite").parquet(os.path.join(out, "events"))
    unavailable_items(p, v).write.mode("overwrite").parquet(os.path.join(out, "rejects"))
    return spark.read.parquet(os.path.join(out, "events")).select(*HISTORY_COLUMNS)


def unavailable_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unavailable_items(*_tables(spark, tables_dir))


def report_line_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_line(poll_snapshot_events(*_tables(spark, tables_dir)))


def playlist_top_n_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return playlist_top_n(common.table(spark, tables_dir, "playlist_responses"))


def title_mismatch_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_mismatch_report(*_tables(spark, tables_dir))


def truncated_responses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return truncated_responses(common.table(spark, tables_dir, "playlist_responses"))


def video_dimension_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the video dimension into a table by video_id (newer fetch wins), twice:
    the second merge of the same responses changes nothing."""
    from chartrank.operators.versioned import VersionedTable

    run = new_run_dir(spark, "video_dimension")
    video_dimension(common.table(spark, tables_dir, "video_responses")).write.parquet(os.path.join(run, "fetched"))
    dim = spark.read.parquet(os.path.join(run, "fetched"))
    store = VersionedTable(spark, os.path.join(run, "videos"), ["video_id"])
    store.upsert(dim, version=1, prefer="fetched_at")
    store.upsert(dim, version=2, prefer="fetched_at")
    return store.read()


def video_view_velocity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video_view_velocity(common.table(spark, tables_dir, "video_responses"))


# --- DuckDB statements of the same results (independent checks) -------------

_ITEMS_SQL = """
WITH __p AS (SELECT DISTINCT ON (playlist_id, polled_at) * FROM playlist_responses)
, __v AS (SELECT DISTINCT ON (video_id, polled_at, fetched_at) * FROM video_responses)
, items AS (
  SELECT playlist_id, polled_at, pos::INTEGER AS position, items[pos] AS item
  FROM __p, range(1, least(len(items), 100) + 1) AS r(pos)
), fetches AS (
  SELECT video_id, polled_at, arg_min(struct_pack(fetched_at := fetched_at, items := items), fetched_at) AS f
  FROM __v GROUP BY ALL
), m AS (
  SELECT i.playlist_id, i.polled_at, i.position, i.item.snippet.resourceId.videoId AS video_id,
         i.item.snippet.title AS title, i.item.snippet IS NOT NULL AS has_snippet,
         f.f.fetched_at AS fetched_at, len(f.f.items) AS n_items, f.f.items[1] AS v
  FROM items i LEFT JOIN fetches f
    ON f.video_id = i.item.snippet.resourceId.videoId AND f.polled_at = i.polled_at
), r AS (
  SELECT *, CASE WHEN NOT has_snippet OR video_id IS NULL THEN 'no_snippet'
                 WHEN fetched_at IS NULL THEN 'no_response'
                 WHEN n_items = 0 THEN 'removed_video'
                 WHEN NOT coalesce(regexp_full_match(v.statistics.viewCount, '[0-9]+'), false) THEN 'no_streams' END AS reason
  FROM m
)
"""

UNAVAILABLE_ITEMS_SQL = _ITEMS_SQL + """
SELECT playlist_id, polled_at, position, video_id, reason FROM r WHERE reason IS NOT NULL
"""

POLL_SNAPSHOT_EVENTS_COLUMNS_SQL = _ITEMS_SQL + """
, ev AS (
  SELECT playlist_id, epoch_us(polled_at) * 1000 + position AS seq,
         to_timestamp(floor(epoch_us(fetched_at) / 1e6)) AS observed_at, title,
         CASE WHEN strpos(v.snippet.title, ' - ') > 0 THEN v.snippet.title[1:strpos(v.snippet.title, ' - ') - 1]
              ELSE v.snippet.title END AS artist,
         CASE WHEN regexp_full_match(v.statistics.likeCount, '[0-9]+') THEN TRY_CAST(v.statistics.likeCount AS BIGINT) END AS likes,
         CASE WHEN regexp_full_match(v.statistics.commentCount, '[0-9]+') THEN TRY_CAST(v.statistics.commentCount AS BIGINT) END AS comments,
         TRY_CAST(v.statistics.viewCount AS BIGINT) AS streams, position
  FROM r WHERE reason IS NULL
)
"""

REPORT_LINE_SQL = POLL_SNAPSHOT_EVENTS_COLUMNS_SQL + """
SELECT playlist_id, seq,
       coalesce(title, 'None') || ' - Likes: ' || coalesce(likes::VARCHAR, 'None') || ' - Comments: ' || coalesce(comments::VARCHAR, 'None')
       || ' - Number of streams: ' || coalesce(streams::VARCHAR, 'None') || ' - Position: ' || position::VARCHAR AS line
FROM ev
"""

PLAYLIST_TOP_N_SQL = """
WITH __p AS (SELECT DISTINCT ON (playlist_id, polled_at) * FROM playlist_responses)
SELECT playlist_id, polled_at, pos::INTEGER AS position, items[pos].snippet.resourceId.videoId AS video_id,
       items[pos].snippet.title AS title
FROM __p, range(1, least(len(items), 5) + 1) AS r(pos)
"""

TITLE_MISMATCH_REPORT_SQL = """
WITH __p AS (SELECT DISTINCT ON (playlist_id, polled_at) * FROM playlist_responses)
, __v AS (SELECT DISTINCT ON (video_id, polled_at, fetched_at) * FROM video_responses)
, items AS (
  SELECT polled_at, items[pos].snippet.resourceId.videoId AS video_id, items[pos].snippet.title AS item_title
  FROM __p, range(1, len(items) + 1) AS r(pos) WHERE items[pos].snippet IS NOT NULL
)
SELECT i.video_id, i.item_title, v.items[1].snippet.title AS video_title, count(DISTINCT i.polled_at) AS polls
FROM items i JOIN __v v ON v.video_id = i.video_id AND v.polled_at = i.polled_at
WHERE len(v.items) > 0 AND i.item_title IS DISTINCT FROM v.items[1].snippet.title
GROUP BY ALL
"""

TRUNCATED_RESPONSES_SQL = """
WITH __p AS (SELECT DISTINCT ON (playlist_id, polled_at) * FROM playlist_responses)
SELECT playlist_id, count(*) AS responses, count(next_page_token) AS truncated,
       count(*) FILTER (WHERE len(items) = 0) AS empty
FROM __p GROUP BY playlist_id
"""

_VIDEO_ROWS_SQL = """
WITH __v AS (SELECT DISTINCT ON (video_id, polled_at, fetched_at) * FROM video_responses)
, vr AS (
  SELECT video_id, fetched_at, items[1].snippet.title AS title, items[1].snippet.channelTitle AS channel,
         CASE WHEN regexp_full_match(items[1].statistics.viewCount, '[0-9]+') THEN TRY_CAST(items[1].statistics.viewCount AS BIGINT) END AS views,
         CASE WHEN regexp_full_match(items[1].statistics.likeCount, '[0-9]+') THEN TRY_CAST(items[1].statistics.likeCount AS BIGINT) END AS likes,
         CASE WHEN regexp_full_match(items[1].statistics.commentCount, '[0-9]+') THEN TRY_CAST(items[1].statistics.commentCount AS BIGINT) END AS comments
  FROM __v WHERE len(items) > 0
)
"""

VIDEO_DIMENSION_UPSERT_SQL = _VIDEO_ROWS_SQL + """
SELECT video_id, max(fetched_at) AS fetched_at, arg_max(title, fetched_at) AS title, arg_max(channel, fetched_at) AS channel,
       arg_max(views, fetched_at) AS views, arg_max(likes, fetched_at) AS likes, arg_max(comments, fetched_at) AS comments,
       count(DISTINCT fetched_at) AS fetches
FROM vr GROUP BY video_id
"""

VIDEO_VIEW_VELOCITY_SQL = _VIDEO_ROWS_SQL + """
, __l AS (
  SELECT video_id, fetched_at, views, lag(fetched_at) OVER w AS prev_fetched_at, lag(views) OVER w AS pv
  FROM vr WHERE views IS NOT NULL WINDOW w AS (PARTITION BY video_id ORDER BY fetched_at)
)
SELECT video_id, fetched_at, prev_fetched_at, views - pv AS delta_views,
       (epoch_us(fetched_at) - epoch_us(prev_fetched_at)) / 3600000000.0 AS hours,
       CASE WHEN fetched_at <> prev_fetched_at
            THEN (views - pv) / ((epoch_us(fetched_at) - epoch_us(prev_fetched_at)) / 3600000000.0) END AS per_hour
FROM __l WHERE prev_fetched_at IS NOT NULL
"""
