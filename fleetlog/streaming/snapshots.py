"""Versioned table snapshots written by micro-batches.

Each micro-batch writes version ``v=<batch id>`` of a table; readers take the
highest complete version (marked by Spark's ``_SUCCESS`` file). Re-running a
batch after a failure rewrites the same version from the same inputs, so the
sink is idempotent and a restarted stream never stores a row twice. Older
versions are left in place for the caller's retention policy.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..session import is_file, list_names, path_exists


def _versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(name[2:]) for name in list_names(spark, root)
                  if name.startswith("v=") and path_exists(spark, os.path.join(root, name, "_SUCCESS")))


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    vs = [v for v in _versions(spark, root) if below is None or v < below]
    return vs[-1] if vs else None


def read_latest(spark: SparkSession, root: str, schema: str, below: int | None = None) -> DataFrame:
    """The newest complete snapshot (older than ``below`` when given); empty with ``schema`` when none."""
    v = latest_version(spark, root, below)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(root, f"v={v}"))


def write_version(df: DataFrame, root: str, version: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(root, f"v={version}"))


def stream_path(spark: SparkSession, path: str) -> str:
    """A file-stream source path: folders as they are, a single local file as a one-file glob."""
    if is_file(spark, path):
        return path[:-1] + "[" + path[-1] + "]"
    return path
