"""Session settings and the shared scratch folder.

Jobs that write intermediate or published tables put them under the folder the
cluster names in ``spark.checkpoint.dir``. That folder is shared by all
executors, so a lost executor never takes written data with it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime re-planning,
# partition coalescing and skew-join splitting) and UTC as the session zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "larder",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for job output, read from ``spark.checkpoint.dir``.

    A cluster has to name this folder, because executors don't see each
    other's disks. Only a local session may leave it unset: this then creates a
    fresh local folder and registers it with the session's context.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    root = tempfile.mkdtemp(prefix="larder-")
    spark.sparkContext.setCheckpointDir(root)
    try:
        spark.conf.set("spark.checkpoint.dir", root)
    except Exception:
        # Some sessions refuse to change core settings at run time; the
        # context's checkpoint folder set above is then the record.
        pass
    return (spark.sparkContext.getCheckpointDir() or root).rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A folder under the scratch root that no earlier run has used."""
    root = scratch_root(spark)
    folder = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in folder or folder.startswith("file:"):
        os.makedirs(folder.removeprefix("file:"), exist_ok=True)
    return folder
