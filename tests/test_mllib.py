"""The grouped closed-form fit agrees with MLlib's LinearRegression on
well-conditioned groups, fitted the way the original training step did."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from chartrank.plans import common, models


def test_matches_mllib(spark, sf001):
    history = common.history(spark, sf001)
    fitted = models.rank_prediction(history).where("r2 > 0.3 AND n >= 8").orderBy("playlist_id", "title").limit(3).collect()
    assert fitted
    features = models.feature_rows(history)
    for row in fitted:
        group = (
            history.where((F.col("playlist_id") == row["playlist_id"]) & (F.col("title") == row["title"]))
            .select("seq")
            .join(features, "seq")
        )
        data = VectorAssembler(inputCols=["f0", "f1"], outputCol="features").transform(group)
        model = LinearRegression(featuresCol="features", labelCol="label").fit(data)
        first = data.orderBy("seq").first()
        mllib_pred = model.transform(data.where(F.col("seq") == first["seq"])).first()["prediction"]
        assert math.isclose(mllib_pred, row["prediction"], rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(model.summary.r2, row["r2"], rel_tol=1e-6, abs_tol=1e-6)
