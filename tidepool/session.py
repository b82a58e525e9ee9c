"""Session helpers: a tuned builder and per-run working folders.

Jobs that write intermediate tables (stream checkpoints, staged files,
counter stores, saved models) put them under the cluster's shared
checkpoint folder, read from the session's ``spark.checkpoint.dir``.  Every
run takes a fresh sub-folder so a rerun never sees an earlier run's output
and nothing has to be deleted.
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import urlparse

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution (partition
# coalescing and skew-join splitting at run time), and ANSI casts.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


# Streaming state kept in RocksDB on local disk instead of executor memory,
# for running counts over many keys (words, users, log files).
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "tidepool",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None,
                  large_state: bool = False,
                  target_partition_mb: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``shuffle_partitions`` is the initial shuffle width; adaptive execution
    coalesces it towards ``target_partition_mb`` per partition at run time
    and splits skewed partitions of joins.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if large_state:
        conf.update(LARGE_STATE_CONF)
    if target_partition_mb:
        conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = f"{target_partition_mb}m"
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def local_path(path: str) -> str | None:
    """The local file-system path of ``path`` (a plain path or a ``file:``
    URI), or None for other file systems."""
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return parsed.path if parsed.scheme else path
    if len(parsed.scheme) == 1:  # a Windows drive letter, not a scheme
        return path
    return None


def parallelism(spark: SparkSession) -> int:
    """Cores available to the session (the shuffle width where the cluster's
    core count is not visible, as over Spark Connect)."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the SparkContext).  A job that must cut lineage or keep state cannot run
    without one, so its absence is an error rather than a silent local path.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store or NFS) visible to every executor")
    return str(path).rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared folder for one run."""
    base = shared_dir(spark)
    path = f"{base}/tidepool/{label}-{uuid.uuid4().hex[:12]}"
    local = local_path(path)
    if local is not None:
        os.makedirs(local, exist_ok=True)
    return path
