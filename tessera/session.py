"""Session helpers: a sensible local session and the shared folder for checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: UTC for all timestamp arithmetic, adaptive execution
# for runtime coalescing and skew splitting, removal of checkpoint files once their data is
# no longer referenced, Arrow for the few bounded transfers to pandas, and no web UI.
DEFAULT_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tessera",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names, as set on the session.

    Iterative jobs cut lineage there and streaming jobs keep their progress there, so it must be
    a folder every executor can reach (HDFS, S3, a shared mount), never a machine-local path.
    Only a local-mode session (one machine, so any folder is shared) without the setting gets
    a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # A Spark Connect session has no SparkContext; only the setting can name the folder.
        sc = None
    if sc is not None:
        root = sc.getCheckpointDir() or root
        if not root and sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-checkpoints-"))
            root = sc.getCheckpointDir()
    if not root:
        raise ValueError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote under a `scratch_path` of its own and no longer reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
