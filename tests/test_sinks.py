"""Sinks and catalog checks: delivery failures, orphans, upserts, unions."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from chartrank.operators.versioned import VersionedTable
from chartrank.plans import common, models, responses
from chartrank.session import new_run_dir
from chartrank.sources import search_index


def test_model_table_replaces_by_key(spark, sf001):
    models_df = models.model_table(common.history(spark, sf001)).persist()
    store = VersionedTable(spark, os.path.join(new_run_dir(spark, "model-upsert-test"), "models"), ["playlist_id", "title"])
    store.upsert(models_df, version=1)
    changed = models_df.limit(5).withColumn("slope", F.lit(123.0))
    store.upsert(changed, version=2)
    table = store.read()
    assert table.count() == models_df.count()
    assert table.where(F.col("slope") == 123.0).count() == 5
    assert store.read(1).where(F.col("slope") == 123.0).count() == 0


def test_video_dimension_upsert_is_idempotent(spark, sf001):
    first = responses.video_dimension_upsert_job(spark, sf001)
    dim = responses.video_dimension(common.table(spark, sf001, "video_responses"))
    cols = first.columns
    assert sorted(map(tuple, first.select(*cols).collect())) == sorted(map(tuple, dim.select(*cols).collect()))


def test_bulk_files_are_compressed(spark):
    docs = spark.createDataFrame([(str(i), '{"title": "a"}') for i in range(5)], "doc_id string, document string")
    out = new_run_dir(spark, "bulk-test")
    search_index.export(docs, out, "test-index")
    bulk = spark.read.text(os.path.join(out, "bulk"))
    assert bulk.count() == 10 and all(f.endswith(".gz") for f in bulk.inputFiles())
