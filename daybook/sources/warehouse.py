"""Where jobs keep what they store: a folder every executor can reach.

Stored tables, stream checkpoints and lineage checkpoints live under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), never on a
machine-local path. Each job run that is not given a folder takes a fresh
sub-folder, so concurrent runs never overwrite each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class NoSharedFolder(RuntimeError):
    """The session names no shared folder for stored data."""


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise NoSharedFolder("set spark.checkpoint.dir to a folder all executors can reach")
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder under the shared root for one job run."""
    return f"{shared_root(spark)}/daybook/{purpose}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])
