"""Session construction and shared storage locations.

Jobs that write tables (the fact store, the partitioned panel, submissions,
saved models) put them under a shared folder.  On a cluster that folder is the
one named by ``spark.checkpoint.dir``, which every executor can reach; the
library reads the setting from the session and only sets its own folder when
the session runs in local mode and has none.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

#: Settings the library relies on: adaptive execution (runtime re-planning,
#: partition coalescing, skew-join splitting), UTC session time and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Joins on more keys than a side is already split by keep that split.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "panelcast",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or return) a session with the library's default settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only in local mode."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder "
            "reachable by every executor")
    local = tempfile.mkdtemp(prefix="panelcast-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return spark.sparkContext.getCheckpointDir() or local


def shared_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``spark.panelcast.output.dir`` wins when set; otherwise a ``panelcast`` folder
    beside the checkpoint data in the shared checkpoint folder.
    """
    configured = spark.conf.get("spark.panelcast.output.dir", None)
    if configured:
        return configured.rstrip("/")
    base = ensure_checkpoint_dir(spark).rstrip("/")
    # The checkpoint folder of a context is ``<dir>/<uuid>``; write beside it.
    return os.path.dirname(base) + "/panelcast-output" if "/" in base else base


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job (never an existing path)."""
    stamp = time.strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/{name}/{stamp}-{uuid.uuid4().hex[:10]}"
