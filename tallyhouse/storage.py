"""Where stored layers live.

Every stored table sits below the shared folder the session names in
``spark.checkpoint.dir`` (or a root the caller passes), so that executors on
any machine can read it and a lost executor never loses stored data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared storage folder: set spark.checkpoint.dir (or pass a root) "
            "to a folder every executor can read and write."
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str, root: str | None = None) -> str:
    """A fresh, unique folder for one run's stored tables."""
    base = (root or shared_root(spark)).rstrip("/")
    return f"{base}/tallyhouse/{purpose}-{uuid.uuid4().hex[:12]}"


def new_version() -> str:
    """A unique version name for one write of a table."""
    return uuid.uuid4().hex[:16]


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder on shared storage.  Only for folders that the caller has written itself in this run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
