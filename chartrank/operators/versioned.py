"""Tables kept as numbered versions of Parquet folders.

Every write produces a new version folder computed from the latest earlier
version, so the version being read is never the one being written, a failed
write leaves the previous version intact, and rewriting the same version
number (a replayed batch) gives the same folder again.  A small manifest
table lists the committed versions.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.spark = spark
        self.path = path
        self.keys = keys
        # Versions committed so far, read from the manifest once and then kept
        # up to date by this instance's own writes (one job or stream owns it).
        self._known: set[int] | None = None

    def _version_path(self, version: int) -> str:
        return os.path.join(self.path, f"v={version:09d}")

    def _manifest(self) -> str:
        return os.path.join(self.path, "_manifest")

    def versions(self) -> list[int]:
        if self._known is None:
            try:
                rows = self.spark.read.parquet(self._manifest()).select("version").distinct().collect()
                self._known = {r["version"] for r in rows}
            except Exception as err:  # no manifest yet
                if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                    raise
                self._known = set()
        return sorted(self._known)

    def latest(self, before: int | None = None) -> int | None:
        vs = [v for v in self.versions() if before is None or v < before]
        return vs[-1] if vs else None

    def read(self, version: int | None = None) -> DataFrame:
        v = self.latest() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        return self.spark.read.parquet(self._version_path(v))

    def write(self, df: DataFrame, version: int, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self._version_path(version))
        self.spark.createDataFrame([(version,)], "version BIGINT").write.mode("append").parquet(self._manifest())
        if self._known is not None:
            self._known.add(version)

    def upsert(self, updates: DataFrame, version: int, prefer: Column | str | None = None) -> None:
        """New version = previous rows whose key is not updated, plus the updates.

        With ``prefer``, a key present in both keeps the row with the larger
        ``prefer`` value (the update on ties).
        """
        prev_v = self.latest(before=version)
        updates = updates.persist()  # read twice below
        if prev_v is None:
            merged = updates.dropDuplicates(self.keys) if prefer is None else _pick(updates, self.keys, prefer)
        else:
            prev = self.read(prev_v).select(*updates.columns)
            if prefer is None:
                merged = prev.join(updates.select(*self.keys), null_safe(prev, updates, self.keys), "left_anti").unionByName(updates)
            else:
                tagged = prev.withColumn("__src", F.lit(0)).unionByName(updates.withColumn("__src", F.lit(1)))
                merged = _pick(tagged, self.keys, prefer, tie="__src").drop("__src")
        self.write(merged, version)
        updates.unpersist()


def null_safe(a: DataFrame, b: DataFrame, keys: list[str]) -> Column:
    """Join condition on ``keys`` under which null equals null."""
    cond = None
    for k in keys:
        c = a[k].eqNullSafe(b[k])
        cond = c if cond is None else cond & c
    return cond


def _pick(df: DataFrame, keys: list[str], prefer: Column | str, tie: str | None = None) -> DataFrame:
    pref = F.col(prefer) if isinstance(prefer, str) else prefer
    order = F.struct(pref.alias("__p"), *( [F.col(tie).alias("__t")] if tie else []))
    others = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*others), order).alias("__row")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__row.{c}").alias(c) for c in others])
