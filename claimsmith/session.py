"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution with skew splitting, UTC for
# landing timestamps and no web UI. Python call-site capture is off: it costs
# several JVM round trips per column expression while plans are built, and the
# models build thousands of expressions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "claimsmith", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the claims jobs."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir``. When it is unset on a local master (tests,
    notebooks) a private temporary folder is created and used as checkpoint folder;
    on a cluster an unset value is an error, because a machine-local folder is not
    visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    app = spark.sparkContext.applicationId
    if app in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[app]
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        _LOCAL_ROOTS[app] = existing.rstrip("/")
        return _LOCAL_ROOTS[app]
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="claimsmith-")
    spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    _LOCAL_ROOTS[app] = root
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point it at the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/checkpoints")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    ensure_checkpoint_dir(spark)
    return f"{shared_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"
