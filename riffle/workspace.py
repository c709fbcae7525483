"""Where jobs keep what they write: models, sinks and stream checkpoints.

Everything lives under the cluster's shared checkpoint folder, read from the
session (``spark.checkpoint.dir``).  Only a local-mode session without that
setting gets a fresh private folder, so tests and notebooks work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder of this session, set up on first use in local mode."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured and not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    root = configured or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="riffle-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder."""
    return "/".join([shared_root(spark), "riffle", *parts])


def fresh(spark: SparkSession, kind: str, name: str) -> str:
    """A new, unused folder for one run of a job (its sinks and checkpoints)."""
    return path(spark, kind, f"{name}-{uuid.uuid4().hex[:12]}")
