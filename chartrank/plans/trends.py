"""How charts move over time: tenures, phases, corrections, totals at every level and counts against earlier ones."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartrank.functions.columns import digits_to_long, utc_day, utc_hour
from chartrank.operators.asof import latest_before
from chartrank.operators.decode import accepted_messages
from chartrank.plans import charts, common, legacy
from chartrank.plans.published import history_video_ids
from chartrank.plans.topic import position_tenures
from chartrank.session import ship_by_value

ship_by_value(__name__)

LEAST_POINTS = 6  # of a phase
PHASE_COST = 0.1  # of a series' variation, for each further phase


def history_stats_as_of(history: DataFrame, playlist_responses: DataFrame, video_responses: DataFrame) -> DataFrame:
    """Each row of ``history`` with the last view count stored for its video at or before its time."""
    rows = history_video_ids(history, playlist_responses, "observed_at", "streams").drop("title", "candidates")
    views = digits_to_long(F.try_element_at("items", F.lit(1)).statistics.viewCount)
    fetches = video_responses.select("video_id", "fetched_at", views.alias("views")).where("views is not null")
    found = latest_before(rows, fetches, "video_id", "observed_at", "fetched_at", ["views"], "fetch")
    return found.select(*rows.columns, "fetch.*").withColumn("gained", F.col("streams") - F.col("views"))


def tenure_survival(history: DataFrame) -> DataFrame:
    """For every chart position, how likely an owner is to still hold it after so many seconds.

    A product-limit estimate: tenures still open at the end of their playlist's
    history count as held for at least that long.  Only times at which a tenure ended are listed.
    """
    tenures = position_tenures(history).where("position is not null")
    last = history.groupBy("playlist_id").agg(F.max("observed_at").alias("last"))
    held = F.unix_seconds(F.coalesce("until", "last")) - F.unix_seconds("since")
    lasted = tenures.join(last, "playlist_id").groupBy("position", held.alias("seconds")).agg(
        F.count(F.lit(1)).alias("tenures"), F.count("until").alias("ended"))
    longer = Window.partitionBy("position").orderBy(F.desc("seconds"))
    ends = lasted.withColumn("at_risk", F.sum("tenures").over(longer)).where("ended > 0")
    kept = F.product(1 - F.col("ended") / F.col("at_risk")).over(Window.partitionBy("position").orderBy("seconds"))
    return ends.select("position", "seconds", "at_risk", "ended", kept.alias("survival"))


def _points():
    """Chart points of a snapshot: 100 for the first position, down to 0 beyond the hundredth."""
    return F.greatest(F.lit(charts.CHART_SIZE + 1) - F.col("position"), F.lit(0)).cast("long")


def chart_points_cube(history: DataFrame, playlists: DataFrame) -> DataFrame:
    """Chart points, snapshots and distinct titles for every subset of region, playlist, day and title.

    ``level`` names the columns that a row is about, so a missing region is told apart from a total over all regions.
    """
    rows = charts.with_region(history, playlists).where("observed_at is not null and position is not null")
    levels = ["region", "playlist_id", "day", "title"]
    # One row for each title's day first: the cube multiplies those, not the snapshots.
    days = rows.groupBy("region", "playlist_id", utc_day(F.col("observed_at")).alias("day"), "title").agg(
        F.sum(_points()).alias("points"), F.count(F.lit(1)).alias("snapshots"))
    named = days.withColumn("name", F.col("title"))
    cube = named.cube(*levels).agg(
        F.concat_ws(",", *(F.when(F.grouping(c) == 0, c) for c in levels)).alias("level"),
        F.sum("points").alias("points"), F.sum("snapshots").alias("snapshots"), F.count_distinct("name").alias("titles"))
    return cube.select("level", *levels, "points", "snapshots", "titles")


def chart_restatements(messages: DataFrame) -> DataFrame:
    """What late messages changed in daily charts by points that were published when their day ended.

    ``first_points`` and ``first_rank`` are those of the published chart, null for a title that was not on it.
    """
    rows = accepted_messages(messages, "timestamp").where("observed_at is not null and position is not null")
    rows = rows.withColumn("day", utc_day(F.col("observed_at")))
    in_time = utc_day(F.col("timestamp")) <= F.col("day")
    points = rows.groupBy("playlist_id", "day", "title").agg(
        F.sum(F.when(in_time, _points())).alias("first_points"), F.sum(_points()).alias("points"))
    ranked = lambda c: F.row_number().over(Window.partitionBy("playlist_id", "day").orderBy(F.desc_nulls_last(c), "title")).cast("long")
    charted = points.withColumns({"first_rank": F.when(F.col("first_points").isNotNull(), ranked("first_points")), "rank": ranked("points")})
    changed = ~F.col("first_rank").eqNullSafe(F.col("rank")) | ~F.col("first_points").eqNullSafe(F.col("points"))
    return charted.where(changed).select("playlist_id", "day", "title", "first_rank", "rank", "first_points", "points")


def phases(hours: np.ndarray, values: np.ndarray, least: int = LEAST_POINTS, cost: float = PHASE_COST) -> list[tuple[int, int, float, float]]:
    """Cut a series into phases with a straight line each: (first, last, value at first, value at last).

    Minimises the squared distances from the lines plus ``cost`` times the
    series' own variation for each further phase; of equally good cuts the one
    with the fewest phases, then the earliest cuts.
    """
    n = len(values)
    x, y = hours - hours.mean(), values - values.mean()
    variation = float((y * y).sum())
    sums = np.zeros((5, n + 1))
    np.cumsum((x, y, x * x, x * y, y * y), axis=1, out=sums[:, 1:])
    sizes = np.arange(n + 1)

    def distances(i):
        """Squared distances from their line of the points from ``i`` on, for every end of a phase that begins there."""
        m, (sx, sy, sxx, sxy, syy) = sizes[least : n + 1 - i], sums[:, i + least :] - sums[:, i : i + 1]
        shared = sxy - sx * sy / m
        return np.maximum(syy - sy * sy / m - shared / (sxx - sx * sx / m) * shared, 0.0)

    def line(i, j):
        """Slope and intercept of the points from ``i`` up to ``j``."""
        m, (sx, sy, sxx, sxy, _) = j - i, sums[:, j] - sums[:, i]
        slope = (sxy - sx * sy / m) / (sxx - sx * sx / m) if m > 1 else 0.0
        return slope, (sy - slope * sx) / m

    nexts = {0: n}
    if n >= 2 * least and variation > 0:
        tolerance = 1e-9 * variation
        total, count, nexts = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64), {}
        total[n] = -cost * variation
        for i in range(n - least, -1, -1):
            sums_here = distances(i) + cost * variation + total[i + least :]
            near = np.flatnonzero(sums_here <= sums_here.min() + tolerance) + i + least
            nexts[i] = int(near[np.argmin(count[near])])  # the first of those with the fewest phases
            total[i], count[i] = sums_here[nexts[i] - i - least], count[nexts[i]] + 1
    out, i = [], 0
    while i < n:
        j = nexts[i]
        slope, base = line(i, j)
        out.append((i, j - 1, *(float(values.mean() + base + slope * x[k]) for k in (i, j - 1))))
        i = j
    return out


def title_trend_phases(history: DataFrame) -> DataFrame:
    """Phases of steady climb, hold or fall in each title's hourly mean position on a playlist."""
    rows = history.where("observed_at is not null and position is not null")
    hourly = rows.groupBy("playlist_id", "title", (F.unix_seconds(utc_hour(F.col("observed_at"))) / 3600).cast("long").alias("hour")).agg(
        F.avg("position").alias("position"))

    # A series has at most one point for each hour of the tracked span.
    series = hourly.groupBy("playlist_id", "title").agg(F.array_sort(F.collect_list(F.struct("hour", "position"))).alias("at"))
    found = T.ArrayType(T.StructType.fromDDL("phase int, from_hour long, to_hour long, points long, from_position double, to_position double"))

    @F.pandas_udf(found)
    def cut(hours: pd.Series, positions: pd.Series) -> pd.Series:
        return pd.Series([
            [(k, int(x[a]), int(x[b]), b - a + 1, start, end) for k, (a, b, start, end) in enumerate(phases(x.astype(float), y), 1)]
            for x, y in zip(hours, positions)])

    made = series.select("playlist_id", "title", F.inline(cut("at.hour", "at.position")))
    return made.withColumns({c: F.timestamp_seconds(F.col(c) * 3600) for c in ("from_hour", "to_hour")})


# --- table-level jobs -------------------------------------------------------


def history_stats_as_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_stats_as_of(
        legacy.history_union_job(spark, tables_dir), common.table(spark, tables_dir, "playlist_responses"), common.table(spark, tables_dir, "video_responses"))


def tenure_survival_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tenure_survival(common.history(spark, tables_dir, ["playlist_id", "seq", "observed_at", "title", "position"]))


def chart_points_cube_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chart_points_cube(common.history(spark, tables_dir, ["playlist_id", "seq", "observed_at", "title", "position"]), common.table(spark, tables_dir, "playlists"))


def chart_restatements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chart_restatements(common.messages(spark, tables_dir))


def title_trend_phases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_trend_phases(common.history(spark, tables_dir))


# --- DuckDB statements of the same results (independent checks) -------------
# TENURE_SURVIVAL_SQL expects a view position_tenures, HISTORY_STATS_AS_OF_SQL a view history_video_ids with times and counts.

TENURE_SURVIVAL_SQL = common.TOPIC_HISTORY_SQL + """
, t AS (
  SELECT position, until IS NOT NULL AS ended, epoch(coalesce(until, last))::BIGINT - epoch(since)::BIGINT AS seconds
  FROM position_tenures JOIN (SELECT playlist_id, max(observed_at) AS last FROM history GROUP BY 1) USING (playlist_id) WHERE position IS NOT NULL
), e AS (SELECT DISTINCT position, seconds FROM t WHERE ended)
, r AS (
  SELECT e.position, e.seconds, count(*) AS at_risk, count(*) FILTER (WHERE t.ended AND t.seconds = e.seconds) AS ended
  FROM e JOIN t ON t.position = e.position AND t.seconds >= e.seconds GROUP BY 1, 2
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY position ORDER BY seconds) AS survival FROM r
"""

CHART_POINTS_CUBE_SQL = common.TOPIC_HISTORY_SQL + """
, r AS (
  SELECT region, playlist_id, CAST(observed_at AS DATE) AS day, h.title, greatest(101 - position, 0) AS points
  FROM history h LEFT JOIN playlists USING (playlist_id) WHERE observed_at IS NOT NULL AND position IS NOT NULL
)
SELECT concat_ws(',', CASE WHEN grouping(region) = 0 THEN 'region' END, CASE WHEN grouping(playlist_id) = 0 THEN 'playlist_id' END,
                 CASE WHEN grouping(day) = 0 THEN 'day' END, CASE WHEN grouping(title) = 0 THEN 'title' END) AS level,
       region, playlist_id, day, title, sum(points)::BIGINT AS points, count(*) AS snapshots, count(DISTINCT title) AS titles
FROM r GROUP BY CUBE (region, playlist_id, day, title)
"""

CHART_RESTATEMENTS_SQL = common.TOPIC_HISTORY_SQL + """
, r AS (
  SELECT playlist_id, CAST(observed_at AS DATE) AS day, replace(raw_title, ',', '-') AS title, greatest(101 - position, 0) AS points,
         "timestamp"::TIMESTAMP < CAST(observed_at AS DATE) + INTERVAL 1 DAY AS in_time
  FROM decoded WHERE reason IS NULL AND observed_at IS NOT NULL AND position IS NOT NULL
), now AS (
  SELECT *, row_number() OVER (PARTITION BY playlist_id, day ORDER BY points DESC, title) AS rank
  FROM (SELECT playlist_id, day, title, sum(points)::BIGINT AS points FROM r GROUP BY ALL)
), first AS (
  SELECT *, row_number() OVER (PARTITION BY playlist_id, day ORDER BY points DESC, title) AS rank
  FROM (SELECT playlist_id, day, title, sum(points)::BIGINT AS points FROM r WHERE in_time GROUP BY ALL)
)
SELECT playlist_id, day, title, first.rank AS first_rank, now.rank AS rank, first.points AS first_points, now.points AS points
FROM now LEFT JOIN first USING (playlist_id, day, title)
WHERE first.rank IS DISTINCT FROM now.rank OR first.points IS DISTINCT FROM now.points
"""

HISTORY_STATS_AS_OF_SQL = """
WITH f AS (
  SELECT video_id, fetched_at, max(TRY_CAST(items[1].statistics.viewCount AS BIGINT)) AS views FROM video_responses
  WHERE regexp_full_match(items[1].statistics.viewCount, '[0-9]+') GROUP BY 1, 2
)
SELECT h.playlist_id, h.source, h.seq, h.video_id, h.observed_at, h.streams, f.fetched_at, f.views, h.streams - f.views AS gained
FROM history_video_ids h ASOF LEFT JOIN f ON f.video_id = h.video_id AND f.fetched_at <= h.observed_at
"""
