"""Session settings and scratch space for jobs that write tables.

Jobs that write tables, checkpoints or landing files put them under the
shared folder the cluster names in ``spark.checkpoint.dir``.  Where that is
unset, a local session uses its warehouse folder, and a cluster's session gets an
error, as its machines may not share that folder.  Each call gets a fresh,
uniquely named folder, so concurrent jobs never collide and nothing has to be
cleared between runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "lakeshelf",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and shuffle sizes at run time (small
    lookups become broadcasts only once their measured size is below the
    threshold; skewed partitions are split).  The session time zone is UTC so
    that shown timestamps match the epoch arithmetic used by the jobs.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _shared_root(spark: SparkSession) -> str:
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder to write to."""
    _shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{_shared_root(spark)}/rdd-checkpoints")


def workspace(spark: SparkSession, name: str) -> str:
    """A new, empty, uniquely named folder for one job run."""
    return f"{_shared_root(spark)}/lakeshelf/{name}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier for tables, views and functions."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
