"""Spark session settings and shared storage locations.

Jobs write their tables and streaming checkpoints under the folder that the
cluster names in ``spark.checkpoint.dir``; that folder is shared by every
executor, so a lost executor's work can be recomputed or re-read from there.
Only on a local master, where no such folder is configured, do we make one.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.fieldrank.warehouse"


def build_session(master: str | None = None, app_name: str = "fieldrank",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Return a session configured for these jobs.

    Adaptive execution re-plans joins and coalesces or splits shuffle
    partitions at runtime (including skewed ones); the UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir``. When it is unset and the master is
    local (tests, a laptop), a fresh folder is made and set; on a cluster an
    unset value is an error, since a machine-local folder would not survive the
    loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; configure a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="fieldrank-ckpt-")
    sc.setCheckpointDir(path)
    return path


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for the tables the jobs publish.

    ``spark.fieldrank.warehouse`` when set, else a folder inside the shared
    checkpoint folder.
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_root(spark)}/fieldrank-warehouse"


def source_key(source_dir: str) -> str:
    """Short stable key of an input folder, so outputs of different inputs never mix."""
    norm = os.path.normpath(source_dir)
    return hashlib.sha1(norm.encode()).hexdigest()[:12]


def job_dir(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """Output folder of one job over one input folder."""
    return "/".join([warehouse_root(spark), source_key(source_dir), *parts])
