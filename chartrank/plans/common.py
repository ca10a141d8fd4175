"""Table-level inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartrank.operators.decode import topic_history
from chartrank.session import ensure_utc
from chartrank.sources.tables import read_table


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed topic messages."""
    return table(spark, tables_dir, "chart_messages")


def history(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The typed topic history, as the ingest stream stores it, or only ``columns`` of it."""
    return topic_history(messages(spark, tables_dir), columns)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, name)


# DuckDB statement of the topic history, used as an independent check of the
# decoder: views named after the tables must exist (chart_messages, ...).
TOPIC_HISTORY_SQL = """
WITH __m AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp",
         decode(key) AS playlist_id, decode(value) AS v
  FROM chart_messages
), __o AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM __m
), __f AS (
  SELECT "partition", "offset", "timestamp", playlist_id, v, o,
    CASE WHEN json_type(o, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(o, '$.id') AS BIGINT) END AS id,
    CASE WHEN json_type(o, '$.dateTime') = 'VARCHAR' THEN json_extract_string(o, '$.dateTime') END AS date_time,
    CASE WHEN json_type(o, '$.title') NOT IN ('NULL') THEN json_extract_string(o, '$.title') END AS raw_title,
    CASE WHEN json_type(o, '$.artist') NOT IN ('NULL') THEN json_extract_string(o, '$.artist') END AS raw_artist,
    CASE WHEN json_type(o, '$.likes') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(o, '$.likes') AS BIGINT)
         WHEN json_type(o, '$.likes') = 'VARCHAR' AND regexp_full_match(json_extract_string(o, '$.likes'), '[0-9]+')
         THEN TRY_CAST(json_extract_string(o, '$.likes') AS BIGINT) END AS likes,
    CASE WHEN json_type(o, '$.comments') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(o, '$.comments') AS BIGINT)
         WHEN json_type(o, '$.comments') = 'VARCHAR' AND regexp_full_match(json_extract_string(o, '$.comments'), '[0-9]+')
         THEN TRY_CAST(json_extract_string(o, '$.comments') AS BIGINT) END AS comments,
    CASE WHEN json_type(o, '$.streams') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(o, '$.streams') AS BIGINT)
         WHEN json_type(o, '$.streams') = 'VARCHAR' AND regexp_full_match(json_extract_string(o, '$.streams'), '[0-9]+')
         THEN TRY_CAST(json_extract_string(o, '$.streams') AS BIGINT) END AS streams,
    CASE WHEN json_type(o, '$.position') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(o, '$.position') AS INTEGER) END AS position
  FROM __o
), decoded AS (
  SELECT *,
    CASE WHEN playlist_id IS NULL THEN 'no_key'
         WHEN o IS NULL THEN 'bad_json'
         WHEN raw_title IS NULL THEN 'no_title'
         WHEN streams IS NULL THEN 'bad_streams'
         WHEN position IS NULL THEN 'bad_position' END AS reason,
    CAST(try_strptime(date_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS observed_at
  FROM __f
), history AS (
  SELECT playlist_id, "offset" AS seq, id, observed_at,
         replace(raw_title, ',', '-') AS title, replace(raw_artist, ',', '-') AS artist,
         likes, comments, streams, position
  FROM decoded WHERE reason IS NULL
)
"""
