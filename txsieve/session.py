"""Session settings and the shared working folder.

Jobs that write tables or cut lineage need a folder every executor can reach. On
a cluster that folder is the one named in ``spark.checkpoint.dir``; jobs read it
from the session and never fall back to a machine-local folder there.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

# Settings that suit these jobs at any scale: adaptive execution re-plans joins
# and coalesces or splits skewed shuffle partitions from runtime statistics.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming deduplication state lives in RocksDB on local disk (checkpointed to
    # the shared folder) rather than in executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

DEFAULT_AS_OF = date(2026, 1, 1)
DEFAULT_RUN_TS = datetime(2026, 1, 1, 6, 0, 0, tzinfo=timezone.utc)


def build_session(master: str | None = None, app: str = "txsieve", **conf: str) -> SparkSession:
    """Start or reuse a session with the recommended settings plus ``conf``.

    Without ``master`` the one given to ``spark-submit`` (or Spark's local default)
    applies, so the same code runs on a laptop and on a cluster.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder comes from ``spark.checkpoint.dir``. Only a local-mode session
    without one gets a fresh folder of its own, since local mode has no other
    machines that would need to reach it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder on a cluster"
        )
    folder = tempfile.mkdtemp(prefix="txsieve-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint folder, for one run's tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/txsieve-work/{name}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Path of a table stored as ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", "UTC")
