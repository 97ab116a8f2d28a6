"""Session settings and lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "fleetlog",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    On a cluster, pass ``master=None`` and let spark-submit decide; size
    ``shuffle_partitions`` so one partition stays well under executor memory.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master and master.startswith("local"):
        conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``, if any."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder to use: ``spark.checkpoint.dir`` when set.

    Only a local-mode session without one gets a fresh folder of its own under
    the machine's temporary directory (there the machine is the whole cluster).
    A cluster session without a shared folder gets none.
    """
    root = checkpoint_root(spark)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="fleetlog-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a table in the checkpoint folder and return it with a short plan.

    The files are compressed by column and survive a lost executor; they stay until the folder is cleared, as
    lazy results may still read them. Without a checkpoint folder the plan is returned unchanged.
    """
    spark = df.sparkSession
    if ensure_checkpoint_dir(spark) is None:
        return df
    path = scratch_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _file_system(spark: SparkSession, path: str):
    """The file system behind ``path`` (local, HDFS or an object store) and the path as it names it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark finds a file or folder at ``path``."""
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names in the folder ``path``; none if it does not exist."""
    fs, p = _file_system(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def create_file(spark: SparkSession, path: str) -> None:
    """An empty file at ``path``."""
    fs, p = _file_system(spark, path)
    fs.create(p).close()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared checkpoint folder for an intermediate table."""
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; intermediate tables need a shared folder")
    return os.path.join(root, f"{name}-{uuid.uuid4().hex}")
