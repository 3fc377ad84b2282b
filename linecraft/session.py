"""Session construction and shared storage locations.

Jobs that must write intermediate results (checkpoints, stream state, stored
tables) put them under the folder the cluster names in ``spark.checkpoint.dir``,
so that every executor can reach them and lost executors do not lose them.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit every job in this package: adaptive execution re-plans
# joins and partition counts at runtime and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Stream state lives in RocksDB (off the JVM heap, spills to local disk) and
    # checkpoints only its changes, so large per-key state does not exhaust
    # executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "linecraft",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session on one machine that has none gets a new temporary folder. On a
    cluster that would break, so there the setting is required.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="linecraft-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, "linecraft", purpose, uuid.uuid4().hex)
