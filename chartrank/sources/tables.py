"""Access to the stored tables: one Parquet dataset per table in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ["chart_messages", "playlist_responses", "video_responses", "history_lines", "slot_lines", "playlists"]


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in ``tables_dir``: ``name.parquet`` (a file or a folder of files)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table; projections and filters applied later reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))
