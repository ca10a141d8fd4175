"""Chart analytics over the topic history: polls, movement, runs and rankings.

Polls come from ``operators.polls`` (distinct instants per playlist), so no
window here spans a whole playlist's rows.  Windows over a title's own rows
partition by (playlist_id, title); rankings over many groups use partial
top-k (WindowGroupLimit) or a histogram of counts instead of a global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartrank.functions.columns import seconds_between, utc_day
from chartrank.operators.polls import poll_table, with_polls
from chartrank.plans import common

# Polling cadence of a tracked playlist, in minutes; a gap above 1.5 cadences misses a poll.
POLL_INTERVAL_MINUTES = 55
MISSED_POLL_FACTOR = 1.5
# Chart points: a row at position p is worth 101 - p; positions above this are worth 0.
CHART_SIZE = 100
TOP_TITLES = 10


def poll_sessions(history: DataFrame) -> DataFrame:
    """One row per reconstructed poll: its span, size, distinct positions, gaps and repeats."""
    rows = with_polls(history)
    agg = rows.groupBy("playlist_id", "poll_start").agg(
        F.max("observed_at").alias("poll_end"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("position").alias("positions"),
        F.max("position").alias("max_position"),
        F.count_if(F.col("position").isNull()).alias("__nullpos"),
    )
    return agg.select(
        "playlist_id",
        "poll_start",
        "poll_end",
        "rows",
        "positions",
        "max_position",
        (F.col("max_position") - F.col("positions")).alias("gaps"),
        (F.col("rows") - F.col("positions") - F.col("__nullpos")).alias("repeats"),
    )


def missed_polls(history: DataFrame, interval_minutes: int = POLL_INTERVAL_MINUTES) -> DataFrame:
    """Consecutive polls further apart than 1.5 intervals, with the number of polls missed."""
    polls = poll_table(history)
    w = Window.partitionBy("playlist_id").orderBy("poll_start")
    gaps = polls.select(
        "playlist_id",
        "poll_start",
        F.lag("poll_start").over(w).alias("prev_start"),
    ).where(F.col("prev_start").isNotNull())
    gaps = gaps.withColumn("gap_minutes", seconds_between(F.col("poll_start"), F.col("prev_start")) / 60.0)
    return gaps.where(F.col("gap_minutes") > interval_minutes * MISSED_POLL_FACTOR).select(
        "playlist_id",
        "poll_start",
        "prev_start",
        "gap_minutes",
        (F.round(F.col("gap_minutes") / interval_minutes) - 1).cast("long").alias("missed"),
    )


def title_polls(history: DataFrame) -> DataFrame:
    """(playlist_id, poll_idx, poll_start, title, position): a title's lowest position per poll."""
    rows = with_polls(history).where(F.col("position").isNotNull())
    return rows.groupBy("playlist_id", "poll_idx", "poll_start", "title").agg(F.min("position").alias("position"))


def _title_timeline(history: DataFrame) -> DataFrame:
    """Each title's polls with its previous and next poll on the same playlist."""
    tp = title_polls(history)
    w = Window.partitionBy("playlist_id", "title").orderBy("poll_idx")
    return tp.select(
        "*",
        F.lag("poll_idx").over(w).alias("__prev_idx"),
        F.lag("position").over(w).alias("__prev_pos"),
        F.lead("poll_idx").over(w).alias("__next_idx"),
    )


def position_movement(history: DataFrame) -> DataFrame:
    """Each title in each poll against the playlist's previous poll: up, down, same, new, re-entry."""
    t = _title_timeline(history)
    consecutive = F.col("__prev_idx") == F.col("poll_idx") - 1
    prev_position = F.when(consecutive, F.col("__prev_pos"))
    move = (
        F.when(prev_position.isNull() & F.col("__prev_idx").isNull(), F.lit("new"))
        .when(prev_position.isNull(), F.lit("re-entry"))
        .when(F.col("position") < prev_position, F.lit("up"))
        .when(F.col("position") > prev_position, F.lit("down"))
        .otherwise(F.lit("same"))
    )
    return t.select("playlist_id", "poll_start", "title", "position", prev_position.alias("prev_position"), move.alias("move"))


def chart_dropouts(history: DataFrame) -> DataFrame:
    """Titles on a playlist's previous poll that are missing from the current one."""
    t = _title_timeline(history)
    polls = poll_table(history)
    gone = t.where(F.col("__next_idx").isNull() | (F.col("__next_idx") > F.col("poll_idx") + 1)).select(
        "playlist_id", (F.col("poll_idx") + 1).alias("poll_idx"), "title", F.col("position").alias("last_position")
    )
    return gone.join(polls, ["playlist_id", "poll_idx"]).select("playlist_id", "poll_start", "title", "last_position")


def daily_churn(history: DataFrame) -> DataFrame:
    """Per playlist and UTC day of poll start: polls, titles entering and titles leaving."""
    polls = poll_table(history).withColumn("day", utc_day(F.col("poll_start")))
    per_day = polls.groupBy("playlist_id", "day").agg(F.count(F.lit(1)).alias("polls"))
    entries = (
        position_movement(history)
        .where(F.col("move").isin("new", "re-entry"))
        .groupBy("playlist_id", utc_day(F.col("poll_start")).alias("day"))
        .agg(F.count(F.lit(1)).alias("entries"))
    )
    exits = (
        chart_dropouts(history)
        .groupBy("playlist_id", utc_day(F.col("poll_start")).alias("day"))
        .agg(F.count(F.lit(1)).alias("exits"))
    )
    out = per_day.join(entries, ["playlist_id", "day"], "left").join(exits, ["playlist_id", "day"], "left")
    return out.select("playlist_id", "day", "polls", F.coalesce("entries", F.lit(0)).alias("entries"), F.coalesce("exits", F.lit(0)).alias("exits"))


def number_one_runs(history: DataFrame) -> DataFrame:
    """Runs of consecutive polls (skipping polls without a number one) led by the same title."""
    rows = with_polls(history).where(F.col("position") == 1)
    leaders = rows.groupBy("playlist_id", "poll_idx", "poll_start").agg(F.min_by("title", "seq").alias("title"))
    w = Window.partitionBy("playlist_id").orderBy("poll_idx")
    changed = F.lag("title").over(w).isNull() | (F.lag("title").over(w) != F.col("title"))
    runs = leaders.withColumn("__new", changed.cast("long")).withColumn(
        "__run", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return runs.groupBy("playlist_id", "__run").agg(
        F.min("poll_start").alias("run_start"),
        F.first("title").alias("title"),
        F.max("poll_start").alias("run_end"),
        F.count(F.lit(1)).alias("polls"),
    ).select("playlist_id", "run_start", "title", "run_end", "polls")


def daily_playlist_summary(history: DataFrame) -> DataFrame:
    """Per playlist and UTC day: polls started, snapshots, distinct titles and the usual number one."""
    rows = history.where(F.col("observed_at").isNotNull()).withColumn("day", utc_day(F.col("observed_at")))
    base = rows.groupBy("playlist_id", "day").agg(
        F.count(F.lit(1)).alias("snapshots"), F.count_distinct("title").alias("titles")
    )
    polls = (
        poll_table(history)
        .groupBy("playlist_id", utc_day(F.col("poll_start")).alias("day"))
        .agg(F.count(F.lit(1)).alias("polls"))
    )
    top = (
        rows.where(F.col("position") == 1)
        .groupBy("playlist_id", "day", "title")
        .agg(F.count(F.lit(1)).alias("__n"))
        .groupBy("playlist_id", "day")
        .agg(F.min_by("title", F.struct((-F.col("__n")).alias("n"), F.col("title").alias("t"))).alias("number_one"))
    )
    out = base.join(polls, ["playlist_id", "day"], "left").join(top, ["playlist_id", "day"], "left")
    return out.select(
        "playlist_id", "day", F.coalesce("polls", F.lit(0)).alias("polls"), "snapshots", "titles", "number_one"
    )


def title_chart_runs(history: DataFrame) -> DataFrame:
    """Each title's life on each playlist: first and last sighting, polls, peak and time at peak."""
    rows = with_polls(history).where(F.col("position").isNotNull())
    per_poll = rows.groupBy("playlist_id", "title", "poll_idx").agg(
        F.min(F.struct("position", "observed_at")).alias("__best"),
        F.min("observed_at").alias("__first"),
        F.max("observed_at").alias("__last"),
    )
    w = Window.partitionBy("playlist_id", "title")
    per_poll = per_poll.withColumn("__peak", F.min("__best.position").over(w))
    return per_poll.groupBy("playlist_id", "title").agg(
        F.min("__first").alias("first_seen"),
        F.max("__last").alias("last_seen"),
        F.count(F.lit(1)).alias("polls"),
        F.min("__peak").alias("peak_position"),
        F.min(F.when(F.col("__best.position") == F.col("__peak"), F.col("__best.observed_at"))).alias("first_peak_at"),
        F.count_if(F.col("__best.position") == F.col("__peak")).alias("polls_at_peak"),
    )


def view_velocity(history: DataFrame) -> DataFrame:
    """View growth per hour between a title's consecutive snapshots on a playlist."""
    rows = history.where(F.col("observed_at").isNotNull())
    w = Window.partitionBy("playlist_id", "title").orderBy("observed_at", "seq")
    prev = rows.select(
        "playlist_id",
        "seq",
        "title",
        "streams",
        "observed_at",
        F.lag("seq").over(w).alias("prev_seq"),
        F.lag("streams").over(w).alias("__prev_streams"),
        F.lag("observed_at").over(w).alias("__prev_at"),
    ).where(F.col("prev_seq").isNotNull())
    hours = seconds_between(F.col("observed_at"), F.col("__prev_at")) / 3600.0
    delta = F.col("streams") - F.col("__prev_streams")
    return prev.select(
        "playlist_id",
        "seq",
        "title",
        "prev_seq",
        delta.alias("delta_streams"),
        hours.alias("hours"),
        F.when(hours != 0, delta / hours).alias("per_hour"),
    )


def counter_regressions(history: DataFrame) -> DataFrame:
    """Snapshots with implausible counters: falling views, more likes than views,
    or more comments than likes."""
    w = Window.partitionBy("playlist_id", "title", F.col("observed_at").isNull()).orderBy("observed_at", "seq")
    prev_streams = F.when(F.col("observed_at").isNotNull(), F.lag("streams").over(w))
    issues = F.array(
        F.when(F.col("streams") < prev_streams, F.lit("views_down")),
        F.when(F.col("likes") > F.col("streams"), F.lit("likes_over_views")),
        F.when(F.col("comments") > F.col("likes"), F.lit("comments_over_likes")),
    )
    flagged = history.select("playlist_id", "seq", "title", F.array_join(issues, ",").alias("issue"))
    return flagged.where(F.col("issue") != "")


def artist_leaderboard(history: DataFrame) -> DataFrame:
    """Artists by chart presence; rank = 1 + number of artists with more snapshots.

    Ranks come from a histogram of snapshot counts instead of a window over
    every artist.  Different counts of n rows in all number at most sqrt(2n), a
    few megabytes for a trillion rows, so the histogram is broadcast: many
    artists share a small count and would meet in one task otherwise.
    """
    artists = history.where(F.col("artist").isNotNull()).groupBy("artist").agg(
        F.count("position").alias("snapshots"),
        F.count_distinct("playlist_id").alias("playlists"),
        F.count_distinct("title").alias("titles"),
        F.min("position").alias("best_position"),
    )
    hist = artists.groupBy("snapshots").agg(F.count(F.lit(1)).alias("__k"))
    above = hist.select(
        "snapshots",
        (F.coalesce(F.sum("__k").over(Window.orderBy(F.desc("snapshots")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1).alias("rank"),
    )
    return artists.join(F.broadcast(above), "snapshots").select("artist", "snapshots", "playlists", "titles", "best_position", "rank")


def cross_playlist_presence(history: DataFrame) -> DataFrame:
    """Per UTC day, titles seen on at least two playlists, with their best position."""
    rows = history.where(F.col("observed_at").isNotNull() & F.col("position").isNotNull())
    return (
        rows.groupBy(utc_day(F.col("observed_at")).alias("day"), "title")
        .agg(F.count_distinct("playlist_id").alias("playlists"), F.min("position").alias("best_position"))
        .where(F.col("playlists") >= 2)
    )


def with_region(history: DataFrame, playlists: DataFrame) -> DataFrame:
    """History rows with the playlist's region (NULL when unknown)."""
    return history.join(playlists.select("playlist_id", "region"), "playlist_id", "left")


def regional_top_titles(history: DataFrame, playlists: DataFrame, k: int = TOP_TITLES) -> DataFrame:
    """Top titles per region and UTC day by chart points (101 - position)."""
    rows = with_region(history, playlists).where(F.col("observed_at").isNotNull() & F.col("position").isNotNull())
    pts = F.when(F.col("position") <= CHART_SIZE, F.lit(CHART_SIZE + 1) - F.col("position")).otherwise(F.lit(0))
    points = rows.groupBy("region", utc_day(F.col("observed_at")).alias("day"), "title").agg(
        F.sum(pts.cast("long")).alias("points")
    )
    w = Window.partitionBy("region", "day").orderBy(F.desc("points"), F.asc("title"))
    ranked = points.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("region", "day", "rank", "title", "points")


def approx_distinct_titles_by_region_day(history: DataFrame, playlists: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct titles per region and day from a mergeable HLL sketch.

    With lg_k = 14 the relative standard error is about 0.8%; small counts are
    held exactly by the sketch's coupon list, so they come out exact.
    """
    rows = with_region(history, playlists).where(F.col("observed_at").isNotNull())
    return rows.groupBy("region", utc_day(F.col("observed_at")).alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("title", lg_k)).cast("double").alias("distinct_titles")
    )


def approx_streams_quantiles_by_position(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of view counts per position (rank error at most 1/accuracy)."""
    rows = history.where(F.col("position").isNotNull())
    q = F.percentile_approx("streams", [0.5, 0.9], accuracy)
    return rows.groupBy("position").agg(F.count(F.lit(1)).alias("rows"), q.alias("__q")).select(
        "position", "rows", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90")
    )


# --- table-level jobs -------------------------------------------------------


def _h(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    """Who was where when, and any ``extra`` columns."""
    return common.history(spark, tables_dir, ["playlist_id", "seq", "observed_at", "title", "position", *extra])


def poll_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return poll_sessions(_h(spark, tables_dir))


def missed_polls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missed_polls(_h(spark, tables_dir))


def position_movement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return position_movement(_h(spark, tables_dir))


def chart_dropouts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chart_dropouts(_h(spark, tables_dir))


def daily_churn_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_churn(_h(spark, tables_dir))


def number_one_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return number_one_runs(_h(spark, tables_dir))


def daily_playlist_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_playlist_summary(_h(spark, tables_dir))


def title_chart_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_chart_runs(_h(spark, tables_dir))


def view_velocity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return view_velocity(_h(spark, tables_dir, "streams"))


def counter_regressions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counter_regressions(_h(spark, tables_dir, "likes", "comments", "streams"))


def artist_leaderboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return artist_leaderboard(common.history(spark, tables_dir, ["playlist_id", "title", "artist", "position"]))


def cross_playlist_presence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cross_playlist_presence(_h(spark, tables_dir))


def regional_top_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regional_top_titles(_h(spark, tables_dir), common.table(spark, tables_dir, "playlists"))


def approx_distinct_titles_by_region_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_titles_by_region_day(_h(spark, tables_dir), common.table(spark, tables_dir, "playlists"))


def approx_streams_quantiles_by_position_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_streams_quantiles_by_position(common.history(spark, tables_dir, ["position", "streams"]))


# --- DuckDB statements of the same results (independent checks) -------------
# Polls are cut row by row here, exactly as stated: previous row by (observed_at, seq).

POLLS_SQL = common.TOPIC_HISTORY_SQL + """
, __hr AS (
  SELECT *, CASE WHEN lag(observed_at) OVER w IS NULL
                   OR epoch_us(observed_at) - epoch_us(lag(observed_at) OVER w) > 5000000 THEN 1 ELSE 0 END AS s
  FROM history WHERE observed_at IS NOT NULL
  WINDOW w AS (PARTITION BY playlist_id ORDER BY observed_at, seq)
), __hp0 AS (
  SELECT *, sum(s) OVER (PARTITION BY playlist_id ORDER BY observed_at, seq ROWS UNBOUNDED PRECEDING) AS poll_idx FROM __hr
), hp AS (
  SELECT *, min(observed_at) OVER (PARTITION BY playlist_id, poll_idx) AS poll_start FROM __hp0
), polls AS (SELECT DISTINCT playlist_id, poll_idx, poll_start FROM hp)
, tp AS (
  SELECT playlist_id, poll_idx, poll_start, title, min(position) AS position
  FROM hp WHERE position IS NOT NULL GROUP BY ALL
), mv AS (
  SELECT c.playlist_id, c.poll_start, c.poll_idx, c.title, c.position, p.position AS prev_position,
         CASE WHEN p.position IS NULL AND NOT EXISTS (
                     SELECT 1 FROM tp e WHERE e.playlist_id = c.playlist_id AND e.title = c.title AND e.poll_idx < c.poll_idx)
              THEN 'new'
              WHEN p.position IS NULL THEN 're-entry'
              WHEN c.position < p.position THEN 'up'
              WHEN c.position > p.position THEN 'down' ELSE 'same' END AS move
  FROM tp c LEFT JOIN tp p ON p.playlist_id = c.playlist_id AND p.title = c.title AND p.poll_idx = c.poll_idx - 1
), dr AS (
  SELECT p.playlist_id, cur.poll_start, cur.poll_idx, p.title, p.position AS last_position
  FROM tp p JOIN polls cur ON cur.playlist_id = p.playlist_id AND cur.poll_idx = p.poll_idx + 1
  WHERE NOT EXISTS (SELECT 1 FROM tp n WHERE n.playlist_id = p.playlist_id AND n.title = p.title AND n.poll_idx = p.poll_idx + 1)
)
"""

POLL_SESSIONS_SQL = POLLS_SQL + """
SELECT playlist_id, poll_start, max(observed_at) AS poll_end, count(*) AS rows,
       count(DISTINCT position) AS positions, max(position) AS max_position,
       max(position) - count(DISTINCT position) AS gaps,
       count(*) - count(DISTINCT position) - count(*) FILTER (WHERE position IS NULL) AS repeats
FROM hp GROUP BY playlist_id, poll_start
"""

MISSED_POLLS_SQL = POLLS_SQL + """
, __g AS (
  SELECT playlist_id, poll_start, lag(poll_start) OVER (PARTITION BY playlist_id ORDER BY poll_start) AS prev_start FROM polls
)
SELECT playlist_id, poll_start, prev_start,
       (epoch_us(poll_start) - epoch_us(prev_start)) / 60000000.0 AS gap_minutes,
       (floor((epoch_us(poll_start) - epoch_us(prev_start)) / 60000000.0 / 55 + 0.5) - 1)::BIGINT AS missed
FROM __g WHERE prev_start IS NOT NULL AND (epoch_us(poll_start) - epoch_us(prev_start)) / 60000000.0 > 82.5
"""

POSITION_MOVEMENT_SQL = POLLS_SQL + """
SELECT playlist_id, poll_start, title, position, prev_position, move FROM mv
"""

CHART_DROPOUTS_SQL = POLLS_SQL + """
SELECT playlist_id, poll_start, title, last_position FROM dr
"""

DAILY_CHURN_SQL = POLLS_SQL + """
, __d AS (SELECT playlist_id, poll_start::DATE AS day, count(*) AS polls FROM polls GROUP BY ALL)
, __e AS (SELECT playlist_id, poll_start::DATE AS day, count(*) AS entries FROM mv WHERE move IN ('new', 're-entry') GROUP BY ALL)
, __x AS (SELECT playlist_id, poll_start::DATE AS day, count(*) AS exits FROM dr GROUP BY ALL)
SELECT playlist_id, day, polls, coalesce(entries, 0) AS entries, coalesce(exits, 0) AS exits
FROM __d LEFT JOIN __e USING (playlist_id, day) LEFT JOIN __x USING (playlist_id, day)
"""

NUMBER_ONE_RUNS_SQL = POLLS_SQL + """
, __l AS (
  SELECT playlist_id, poll_idx, poll_start, arg_min(title, seq) AS title FROM hp WHERE position = 1 GROUP BY ALL
), __c AS (
  SELECT *, CASE WHEN lag(title) OVER w IS NULL OR lag(title) OVER w <> title THEN 1 ELSE 0 END AS nw
  FROM __l WINDOW w AS (PARTITION BY playlist_id ORDER BY poll_idx)
), __r AS (
  SELECT *, sum(nw) OVER (PARTITION BY playlist_id ORDER BY poll_idx ROWS UNBOUNDED PRECEDING) AS run FROM __c
)
SELECT playlist_id, min(poll_start) AS run_start, any_value(title) AS title, max(poll_start) AS run_end, count(*) AS polls
FROM __r GROUP BY playlist_id, run
"""

DAILY_PLAYLIST_SUMMARY_SQL = POLLS_SQL + """
, __b AS (
  SELECT playlist_id, observed_at::DATE AS day, count(*) AS snapshots, count(DISTINCT title) AS titles
  FROM history WHERE observed_at IS NOT NULL GROUP BY ALL
), __p AS (SELECT playlist_id, poll_start::DATE AS day, count(*) AS polls FROM polls GROUP BY ALL)
, __n AS (
  SELECT playlist_id, observed_at::DATE AS day, title, count(*) AS k
  FROM history WHERE observed_at IS NOT NULL AND position = 1 GROUP BY ALL
), __t AS (
  SELECT playlist_id, day, title AS number_one,
         row_number() OVER (PARTITION BY playlist_id, day ORDER BY k DESC, title) AS rk FROM __n
)
SELECT playlist_id, day, coalesce(polls, 0) AS polls, snapshots, titles, number_one
FROM __b LEFT JOIN __p USING (playlist_id, day) LEFT JOIN (SELECT * FROM __t WHERE rk = 1) USING (playlist_id, day)
"""

TITLE_CHART_RUNS_SQL = POLLS_SQL + """
, __r AS (SELECT * FROM hp WHERE position IS NOT NULL)
, __pk AS (SELECT playlist_id, title, min(position) AS peak FROM __r GROUP BY ALL)
SELECT r.playlist_id, r.title, min(observed_at) AS first_seen, max(observed_at) AS last_seen,
       count(DISTINCT poll_idx) AS polls, any_value(peak) AS peak_position,
       min(observed_at) FILTER (WHERE position = peak) AS first_peak_at,
       count(DISTINCT poll_idx) FILTER (WHERE position = peak) AS polls_at_peak
FROM __r r JOIN __pk USING (playlist_id, title) GROUP BY r.playlist_id, r.title
"""

VIEW_VELOCITY_SQL = common.TOPIC_HISTORY_SQL + """
, __v AS (
  SELECT playlist_id, seq, title, streams, observed_at,
         lag(seq) OVER w AS prev_seq, lag(streams) OVER w AS ps, lag(observed_at) OVER w AS pa
  FROM history WHERE observed_at IS NOT NULL
  WINDOW w AS (PARTITION BY playlist_id, title ORDER BY observed_at, seq)
)
SELECT playlist_id, seq, title, prev_seq, streams - ps AS delta_streams,
       (epoch_us(observed_at) - epoch_us(pa)) / 3600000000.0 AS hours,
       CASE WHEN observed_at <> pa THEN (streams - ps) / ((epoch_us(observed_at) - epoch_us(pa)) / 3600000000.0) END AS per_hour
FROM __v WHERE prev_seq IS NOT NULL
"""

COUNTER_REGRESSIONS_SQL = common.TOPIC_HISTORY_SQL + """
, __p AS (
  SELECT h.*, CASE WHEN observed_at IS NOT NULL THEN
              lag(streams) OVER (PARTITION BY playlist_id, title, observed_at IS NULL ORDER BY observed_at, seq) END AS ps
  FROM history h
), __i AS (
  SELECT playlist_id, seq, title,
         concat_ws(',', CASE WHEN streams < ps THEN 'views_down' END,
                        CASE WHEN likes > streams THEN 'likes_over_views' END,
                        CASE WHEN comments > likes THEN 'comments_over_likes' END) AS issue
  FROM __p
)
SELECT * FROM __i WHERE issue <> ''
"""

ARTIST_LEADERBOARD_SQL = common.TOPIC_HISTORY_SQL + """
, __a AS (
  SELECT artist, count(position) AS snapshots, count(DISTINCT playlist_id) AS playlists,
         count(DISTINCT title) AS titles, min(position) AS best_position
  FROM history WHERE artist IS NOT NULL GROUP BY artist
)
SELECT *, rank() OVER (ORDER BY snapshots DESC) AS rank FROM __a
"""

CROSS_PLAYLIST_PRESENCE_SQL = common.TOPIC_HISTORY_SQL + """
SELECT observed_at::DATE AS day, title, count(DISTINCT playlist_id) AS playlists, min(position) AS best_position
FROM history WHERE observed_at IS NOT NULL AND position IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT playlist_id) >= 2
"""

REGIONAL_TOP_TITLES_SQL = common.TOPIC_HISTORY_SQL + """
, __p AS (
  SELECT p.region, h.observed_at::DATE AS day, h.title,
         sum(CASE WHEN h.position <= 100 THEN 101 - h.position ELSE 0 END) AS points
  FROM history h LEFT JOIN playlists p USING (playlist_id)
  WHERE h.observed_at IS NOT NULL AND h.position IS NOT NULL GROUP BY ALL
), __r AS (
  SELECT *, row_number() OVER (PARTITION BY region, day ORDER BY points DESC, title) AS rank FROM __p
)
SELECT region, day, rank, title, points FROM __r WHERE rank <= 10
"""
