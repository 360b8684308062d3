"""Session helpers: where a job may write its working files.

Jobs that stage data (streams, merges, loads) need a folder every executor
can reach. On a cluster that is the folder named by ``spark.checkpoint.dir``;
it must be set by whoever starts the session. A local-mode session without it
gets a fresh temporary folder, which is safe because driver and executors
share one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set for local mode if absent."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="lakeshore-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, empty folder name below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return join_path(root, f"{label}-{uuid.uuid4().hex[:12]}")


def join_path(base: str, *parts: str) -> str:
    """Join path parts with '/' so URIs (s3a://, abfs://, file:/) stay intact."""
    out = base.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out
