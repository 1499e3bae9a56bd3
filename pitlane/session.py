"""Session settings and the shared work area.

Jobs that store tables (bronze, silver, gold, the ledger, stream checkpoints)
need a folder every executor can reach.  The cluster names it in
``spark.checkpoint.dir``; :func:`work_root` reads it from the session and, on
a cluster, never falls back to a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing and
# skew splitting), UTC clocks, and a broadcast threshold that Spark checks
# against the measured or estimated size of a join side.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "pitlane",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables and checkpoints made by jobs.

    The cluster names it in ``spark.checkpoint.dir``.  A single-machine
    session (``local[...]`` master) without one gets a fresh temporary
    folder, which is shared by construction there; on a cluster the call
    raises, since a machine-local folder would lose data when an executor
    goes away.
    """
    root = checkpoint_dir(spark)
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pitlane-"))
        root = checkpoint_dir(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that store tables need a "
            "shared folder (set it on the cluster or with "
            "spark.sparkContext.setCheckpointDir)")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the work root for one run."""
    return f"{work_root(spark)}/pitlane/{purpose}-{uuid.uuid4().hex[:12]}"
