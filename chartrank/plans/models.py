"""Per-title regression of chart position on view count, and what is built on it.

Titles are grouped per playlist and compared exactly.  Every model comes out of
one grouped aggregation, so the cost does not grow with the number of titles
and nothing is collected on the driver.
"""

from __future__ import annotations

import os

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartrank.functions.columns import r2_label, time_text
from chartrank.operators import regression as R
from chartrank.operators.ordinal import global_row_number
from chartrank.operators.versioned import VersionedTable
from chartrank.plans import common
from chartrank.session import new_run_dir

MODEL_KEYS = ["playlist_id", "title"]
# History columns that the models are fitted and judged on.
POINT_COLUMNS = [*MODEL_KEYS, "seq", "streams", "position"]
# Number of first rows shown by the preview, as in the console output of the original job.
PREVIEW_ROWS = 20
# Split weights of the original training step: everything trains, the test part is empty.
TRAIN_WEIGHTS = (1.0, 0.0)


def labelled(history: DataFrame) -> DataFrame:
    """Rows the models are fitted on: a position and a view count."""
    return history.where(F.col("position").isNotNull() & F.col("streams").isNotNull())


def _fitted(history: DataFrame, *extra) -> DataFrame:
    aggs = R.moment_aggs(F.col("streams"), F.col("position"))
    return R.fit(labelled(history).groupBy(*MODEL_KEYS).agg(*aggs, *extra))


def rank_prediction(history: DataFrame, pick: str = "first") -> DataFrame:
    """One prediction document per (playlist, title).

    The document describes the title's first labelled row (lowest seq), or with
    ``pick="latest"`` its last one: its position, artist, likes, view count and
    time, and the prediction of the title's own model at that view count.  Fit
    and row come out of the same aggregation.
    """
    by_seq = {"first": F.min_by, "latest": F.max_by}[pick]
    described = by_seq(F.struct("position", "artist", "likes", "streams", "observed_at"), F.col("seq"))
    fitted = _fitted(history, described.alias("__row"))
    return fitted.select(
        "playlist_id",
        "title",
        F.col("__row.position").alias("position"),
        R.predict(F.col("__row.streams")).alias("prediction"),
        F.col("__row.artist").alias("artist"),
        F.col("__row.likes").alias("likes"),
        F.col("__row.streams").alias("streams"),
        time_text(F.col("__row.observed_at")).alias("datetime"),
        F.col("m_n").alias("n"),
        "r2",
    )


def model_table(history: DataFrame) -> DataFrame:
    """Every model with its fit statistics, keyed by (playlist_id, title)."""
    return _fitted(history).select(*MODEL_KEYS, *R.model_columns())


def scoring_models(history: DataFrame) -> DataFrame:
    """What a prediction needs of every title's model."""
    return _fitted(history.where(F.col("title").isNotNull())).select(*MODEL_KEYS, *R.PREDICT_COLUMNS)


def model_report(models: DataFrame) -> DataFrame:
    """One evaluation line per model; an undefined R-squared reads NaN."""
    return models.select(
        *MODEL_KEYS, F.concat(F.lit("R-Squared error: "), r2_label(F.col("r2"))).alias("line")
    )


def score_history_rows(history: DataFrame) -> DataFrame:
    """Every labelled row scored by its own title's model; not rounded or clamped."""
    fitted = scoring_models(history)
    rows = labelled(history).select(*MODEL_KEYS, "seq", "streams", "position")
    scored = rows.join(fitted, MODEL_KEYS)
    return scored.select(
        "playlist_id",
        "seq",
        "title",
        "streams",
        "position",
        R.predict(F.col("streams")).alias("prediction"),
    ).withColumn("residual", F.col("position") - F.col("prediction"))


def next_poll_prediction_error(history: DataFrame, min_rows: int = 3) -> DataFrame:
    """Hold out each title's latest labelled row, fit on the rest, and score it.

    The full sums and the held-out row come from one aggregation; the held-out
    row's terms are then subtracted, so no second pass over the rows is needed.
    """
    aggs = R.moment_aggs(F.col("streams"), F.col("position"))
    last = F.max_by(F.struct("streams", "position"), F.col("seq")).alias("__last")
    grouped = labelled(history).groupBy(*MODEL_KEYS).agg(*aggs, last).where(F.col("m_n") >= min_rows)
    held = R.fit(R.remove_row(grouped, F.col("__last.streams"), F.col("__last.position")))
    return held.select(
        *MODEL_KEYS,
        F.col("m_n").alias("n"),
        F.col("__last.position").alias("actual"),
        R.predict(F.col("__last.streams")).alias("prediction"),
    ).withColumn("abs_error", F.abs(F.col("actual") - F.col("prediction")))


def title_index(history: DataFrame) -> DataFrame:
    """Titles numbered from 0 by descending row count, ties in code-point order.

    This is the title feature of the model.  The numbering is a distributed
    global row number, not a single-partition window.
    """
    counts = history.groupBy("title").agg(F.count(F.lit(1)).alias("rows"))
    numbered = global_row_number(counts, [F.desc("rows"), F.asc("title")], "__rn")
    return numbered.select("title", "rows", (F.col("__rn") - 1).cast("double").alias("title_index"))


def feature_rows(history: DataFrame) -> DataFrame:
    """Training rows: (title index, view count) as features and position as label.

    The index is fitted over all rows, so unlabelled rows still count toward the
    title frequencies; they are dropped afterwards.
    """
    index = title_index(history).select("title", "title_index")
    rows = history.join(index, "title").where(F.col("position").isNotNull())
    return rows.select(
        "playlist_id",
        "seq",
        F.col("title_index").alias("f0"),
        F.col("streams").cast("double").alias("f1"),
        F.col("position").alias("label"),
    )


def feature_vectors(history: DataFrame) -> DataFrame:
    """Labelled history rows with title index and view count as one vector, as model trainers take it."""
    index = title_index(history).select("title", "title_index")
    rows = history.where(F.col("position").isNotNull()).join(index, "title")
    vectors = VectorAssembler(inputCols=["title_index", "streams"], outputCol="features").transform(rows)
    return vectors.select(
        "playlist_id", "seq", "observed_at", "title", "artist", "likes", "streams", "title_index", "features", "position")


def feature_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the training table and return its rows with the vectors as arrays."""
    path = os.path.join(new_run_dir(spark, "feature_vectors"), "training")
    feature_vectors(common.history(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path).withColumn("features", vector_to_array("features"))


def train_split(history: DataFrame, weights: tuple[float, float] = TRAIN_WEIGHTS, seed: int = 42) -> DataFrame:
    """Assign each labelled row to 'train' or 'test'.

    Membership is a repeatable pseudo-random draw from a hash of the row key,
    so it does not depend on partitioning; weight 1.0/0.0 puts every row in train.
    """
    w_train = weights[0] / (weights[0] + weights[1])
    u = (F.abs(F.xxhash64("playlist_id", "seq", F.lit(seed))) % F.lit(1_000_000)) / F.lit(1_000_000.0)
    rows = history.where(F.col("position").isNotNull())
    return rows.select("playlist_id", "seq", F.when(u < F.lit(w_train), "train").otherwise("test").alias("part"))


def preview(history: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows by playlist and arrival order (a top-n, planned as TakeOrderedAndProject)."""
    return history.orderBy("playlist_id", "seq").limit(n).select("playlist_id", "seq", "title", "streams", "position")


# --- table-level jobs -------------------------------------------------------


def rank_prediction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, store the predictions, hand one document per title to the index
    export, and return the stored predictions."""
    from chartrank.plans.exports import prediction_documents
    from chartrank.sources import search_index

    out = new_run_dir(spark, "rank_prediction")
    rank_prediction(common.history(spark, tables_dir, [*POINT_COLUMNS, "observed_at", "artist", "likes"])).write.mode("overwrite").parquet(os.path.join(out, "predictions"))
    stored = spark.read.parquet(os.path.join(out, "predictions"))
    search_index.export(prediction_documents(stored), os.path.join(out, "index"), search_index.PREDICTION_INDEX)
    return stored


def model_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, write the model table, write the same models again (a retrain that
    replaces rows by key) and return the table as read back."""
    run = new_run_dir(spark, "model_table")
    model_table(common.history(spark, tables_dir, POINT_COLUMNS)).write.parquet(os.path.join(run, "fitted"))
    models = spark.read.parquet(os.path.join(run, "fitted"))
    store = VersionedTable(spark, os.path.join(run, "models"), MODEL_KEYS)
    store.upsert(models, version=1)
    store.upsert(models, version=2)
    return store.read()


def model_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_report(model_table(common.history(spark, tables_dir, POINT_COLUMNS)))


def score_history_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_history_rows(common.history(spark, tables_dir, POINT_COLUMNS))


def next_poll_prediction_error_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return next_poll_prediction_error(common.history(spark, tables_dir, POINT_COLUMNS))


def title_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_index(common.history(spark, tables_dir, ["title"]))


def feature_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_rows(common.history(spark, tables_dir, POINT_COLUMNS))


def train_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_split(common.history(spark, tables_dir, ["playlist_id", "seq", "position"]))


def preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preview(common.history(spark, tables_dir, POINT_COLUMNS))


# --- DuckDB statements of the same results (independent checks) -------------

FIT_SQL = common.TOPIC_HISTORY_SQL + """
, __g AS (
  SELECT playlist_id, title, count(*) AS n,
         sum(streams::HUGEINT) AS sx, sum(position::HUGEINT) AS sy,
         sum(streams::HUGEINT * streams) AS sxx, sum(streams::HUGEINT * position) AS sxy,
         sum(position::HUGEINT * position) AS syy,
         arg_min(struct_pack(position := position, artist := artist, likes := likes, streams := streams,
                             observed_at := observed_at), seq) AS f,
         arg_max(struct_pack(streams := streams, position := position), seq) AS l
  FROM history WHERE position IS NOT NULL AND streams IS NOT NULL GROUP BY 1, 2
), __t AS (
  SELECT *, n * sxx - sx * sx AS vx, n * syy - sy * sy AS vy, n * sxy - sx * sy AS c FROM __g
), fit AS (
  SELECT *, CASE WHEN vx = 0 THEN 0.0 ELSE c::DOUBLE / vx::DOUBLE END AS slope,
         CASE WHEN vy = 0 THEN NULL WHEN vx = 0 THEN 0.0
              ELSE (c::DOUBLE / vx::DOUBLE) * (c::DOUBLE / vy::DOUBLE) END AS r2
  FROM __t
)
"""

RANK_PREDICTION_SQL = FIT_SQL + """
SELECT playlist_id, title, f.position AS position,
       (sy::DOUBLE + slope * (n * f.streams::HUGEINT - sx)::DOUBLE) / n AS prediction,
       f.artist AS artist, f.likes AS likes, f.streams AS streams,
       strftime(f.observed_at, '%Y-%m-%d %H:%M:%S') AS datetime, n, r2
FROM fit
"""

MODEL_TABLE_SQL = FIT_SQL + """
SELECT playlist_id, title, n, sx::DECIMAL(38,0) AS sum_x, sy::DECIMAL(38,0) AS sum_y, slope,
       (sy::DOUBLE - slope * sx::DOUBLE) / n AS intercept, r2
FROM fit
"""

MODEL_REPORT_SQL = FIT_SQL + """
SELECT playlist_id, title,
       'R-Squared error: ' || CASE WHEN r2 IS NULL OR isnan(r2) THEN 'NaN' ELSE printf('%.6f', round(r2, 6)) END AS line
FROM fit
"""

SCORE_HISTORY_ROWS_SQL = FIT_SQL + """
SELECT h.playlist_id, h.seq, h.title, h.streams, h.position,
       (fit.sy::DOUBLE + fit.slope * (fit.n * h.streams::HUGEINT - fit.sx)::DOUBLE) / fit.n AS prediction,
       h.position - (fit.sy::DOUBLE + fit.slope * (fit.n * h.streams::HUGEINT - fit.sx)::DOUBLE) / fit.n AS residual
FROM history h JOIN fit USING (playlist_id, title)
WHERE h.position IS NOT NULL AND h.streams IS NOT NULL
"""

NEXT_POLL_PREDICTION_ERROR_SQL = common.TOPIC_HISTORY_SQL + """
, __r AS (
  SELECT *, row_number() OVER (PARTITION BY playlist_id, title ORDER BY seq DESC) AS rk,
         count(*) OVER (PARTITION BY playlist_id, title) AS cnt
  FROM history WHERE position IS NOT NULL AND streams IS NOT NULL
), __g AS (
  SELECT playlist_id, title, count(*) AS n,
         sum(streams::HUGEINT) AS sx, sum(position::HUGEINT) AS sy,
         sum(streams::HUGEINT * streams) AS sxx, sum(streams::HUGEINT * position) AS sxy
  FROM __r WHERE rk > 1 AND cnt >= 3 GROUP BY 1, 2
), __h AS (SELECT playlist_id, title, streams AS hx, position AS hy FROM __r WHERE rk = 1 AND cnt >= 3)
, __s AS (
  SELECT *, CASE WHEN n * sxx - sx * sx = 0 THEN 0.0
                 ELSE (n * sxy - sx * sy)::DOUBLE / (n * sxx - sx * sx)::DOUBLE END AS slope
  FROM __g JOIN __h USING (playlist_id, title)
)
SELECT playlist_id, title, n, hy AS actual,
       (sy::DOUBLE + slope * (n * hx::HUGEINT - sx)::DOUBLE) / n AS prediction,
       abs(hy - (sy::DOUBLE + slope * (n * hx::HUGEINT - sx)::DOUBLE) / n) AS abs_error
FROM __s
"""

TITLE_INDEX_SQL = common.TOPIC_HISTORY_SQL + """
SELECT title, count(*) AS rows,
       (row_number() OVER (ORDER BY count(*) DESC, title ASC) - 1)::DOUBLE AS title_index
FROM history GROUP BY title
"""

FEATURE_ROWS_SQL = common.TOPIC_HISTORY_SQL + """
, __i AS (
  SELECT title, (row_number() OVER (ORDER BY count(*) DESC, title ASC) - 1)::DOUBLE AS ti
  FROM history GROUP BY title
)
SELECT playlist_id, seq, ti AS f0, streams::DOUBLE AS f1, position AS label
FROM history JOIN __i USING (title) WHERE position IS NOT NULL
"""

TRAIN_SPLIT_SQL = common.TOPIC_HISTORY_SQL + """
SELECT playlist_id, seq, 'train' AS part FROM history WHERE position IS NOT NULL
"""

PREVIEW_SQL = common.TOPIC_HISTORY_SQL + """
SELECT playlist_id, seq, title, streams, position FROM history
ORDER BY playlist_id, seq LIMIT 20
"""
