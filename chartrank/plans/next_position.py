"""One model over all playlists and titles that predicts a title's next chart position.

Charts swing back: a title that jumped tends to return towards where it was
before.  The model learns from a title's last positions and their mean how
much of a move to expect to stay.
"""

from __future__ import annotations

import json
import logging
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartrank.operators.decode import accepted_messages
from chartrank.plans import common
from chartrank.session import new_run_dir

log = logging.getLogger(__name__)

LAGS = 4
FEATURES = [*(f"lag{n}" for n in range(1, LAGS + 1)), "usual"]
#: Messages from this time on test the model; earlier ones train it.
TEST_FROM = "2025-09-25 00:00:00"


def position_features(history: DataFrame) -> DataFrame:
    """Rows of ``history`` with an earlier row of their title on the playlist, and what that past says.

    ``previous`` is the title's position in its row with the next lower seq.
    Features come from lower seqs alone; where the past is shorter than
    ``LAGS`` rows, its first position stands for what is missing.
    """
    past = Window.partitionBy("playlist_id", "title").orderBy("seq")
    lags = [F.lag("position", n).over(past) for n in range(1, LAGS + 1)]
    rows = history.withColumn("previous", lags[0])
    for n in range(1, LAGS + 1):
        rows = rows.withColumn(f"lag{n}", F.coalesce(lags[n - 1], *([F.col(f"lag{n - 1}")] if n > 1 else [])).cast("double"))
    rows = rows.withColumn("usual", F.avg("position").over(past.rowsBetween(Window.unboundedPreceding, -1)))
    return rows.where(F.col("previous").isNotNull())


def train(rows: DataFrame, path: str) -> None:
    """Fit the model on ``position_features`` rows and save it under ``path``."""
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LinearRegression(labelCol="position")]
    Pipeline(stages=stages).fit(rows).write().overwrite().save(path)


def predict(rows: DataFrame, path: str) -> DataFrame:
    """Add ``prediction`` by the model saved under ``path``."""
    return PipelineModel.load(path).transform(rows).drop("features")


def errors(predicted: DataFrame) -> dict:
    """Root mean squares of what the model and the previous position are off by, and the number of rows."""
    rms = lambda c: F.sqrt(F.avg(F.pow(F.col("position") - F.col(c), 2)))
    return predicted.agg(F.count(F.lit(1)).alias("rows"), rms("prediction").alias("model"), rms("previous").alias("previous")).first().asDict()


def next_position_model(messages: DataFrame, root: str, test_from: str = TEST_FROM) -> DataFrame:
    """Train on messages from before ``test_from``, save the model, and predict the later ones with it.

    Everything lies under ``root``: the model, the predictions, and both errors in
    ``errors``.  Without any earlier row to learn from, the previous position is the prediction.
    """
    spark = messages.sparkSession
    accepted = accepted_messages(messages, "timestamp")
    history = accepted.select(
        "playlist_id", F.col("offset").alias("seq"), "title", "position", (F.col("timestamp") < F.lit(test_from).cast("timestamp")).alias("trains"))
    path = lambda name: os.path.join(root, name)
    position_features(history).select("playlist_id", "seq", "title", "position", "previous", *FEATURES, "trains").write.parquet(path("features"))
    rows = spark.read.parquet(path("features"))
    training, tested = rows.where("trains"), rows.where("not trains")
    if training.isEmpty():
        predicted = tested.withColumn("prediction", F.col("previous").cast("double"))
    else:
        train(training, path("model"))
        predicted = predict(tested, path("model"))
    predicted.select("playlist_id", "seq", "title", "position", "previous", "prediction").write.parquet(path("predictions"))
    predicted = spark.read.parquet(path("predictions"))
    found = errors(predicted)
    log.info("next position: %s", found)
    spark.createDataFrame([(json.dumps(found),)], "value string").coalesce(1).write.text(path("errors"))
    return predicted


def next_position_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return next_position_model(common.messages(spark, tables_dir), new_run_dir(spark, "next_position_model"))
