"""Session settings and the shared work folder.

Jobs that write intermediate tables (backfill chunks, snapshots, stream
checkpoints) put them under the folder named by ``spark.checkpoint.dir``,
which on a cluster must be shared storage (HDFS, S3, ...). A session that
leaves it unset gets a fresh local folder only when it runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library's plans are designed for: adaptive execution (runtime
# coalescing, skew-join splitting, broadcast conversion of small stages) and
# zone-independent timestamps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "copurchase", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, from ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode, a fresh
    temporary folder is created and recorded in the session; on a cluster an
    absent setting is an error, since a machine-local folder would not be
    visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        checkpoint = spark.sparkContext.getCheckpointDir()
        root = checkpoint if checkpoint else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stored-table jobs")
        root = tempfile.mkdtemp(prefix="copurchase-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
