"""Session construction and the shared storage folder used for written tables and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every tidewell job is written against. They are applied only when this module builds
# the session; a session handed in from outside keeps its own settings.
DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tidewell",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the settings the jobs expect.

    On a cluster, pass the cluster's master and size ``shuffle_partitions`` so that each shuffle
    partition holds roughly 100-200 MB at the target data size.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


_LOCAL_FOLDERS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder for written tables and checkpoints.

    The folder comes from ``spark.checkpoint.dir``, which a cluster sets to shared storage that
    survives the loss of any executor. Only a local session without that setting gets a fresh
    private folder of its own (one per application); a cluster session without it is an error,
    because a machine-local folder would lose data when an executor goes away.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tidewell jobs")
    folder = _LOCAL_FOLDERS.get(sc.applicationId)
    if folder is None:
        folder = tempfile.mkdtemp(prefix="tidewell-")
        _LOCAL_FOLDERS[sc.applicationId] = folder
        sc.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, name: str) -> str:
    """A folder under the shared folder that belongs to this run only."""
    return os.path.join(shared_dir(spark), "tidewell-runs", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str = "step") -> DataFrame:
    """Compute a DataFrame once, write it to the shared folder, and continue from the written table.

    This cuts the lineage of iterative jobs. The rows survive the loss of any executor, hold no
    executor memory, and have a known size, from which Spark picks join strategies.
    """
    folder = run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
