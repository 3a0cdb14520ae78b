"""Shared folders for materialized intermediates and job outputs.

Lineage is cut with reliable checkpoints in the folder the cluster names in
``spark.checkpoint.dir``; that folder must be on storage every executor can
reach, so a lost executor never takes materialized data with it. On a local
master with no folder configured, a fresh temporary folder is used, which is
what tests do; on a cluster an unset folder is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` when needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master == "local" or sc.master.startswith("local["):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="varzea-checkpoint-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder (HDFS, object store) "
            "for checkpoints and job outputs"
        )
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/work/{name}-{uuid.uuid4().hex[:12]}"
