"""Shared storage for intermediate tables of a run.

Intermediate tables go under the cluster's checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach, in a folder of
their own per run so that concurrent runs never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str, work_dir: str | None = None) -> str:
    """A new, unique folder for one run's intermediate tables."""
    base = (work_dir or checkpoint_root(spark)).rstrip("/")
    return f"{base}/tradelens/{purpose}/{uuid.uuid4().hex}"
