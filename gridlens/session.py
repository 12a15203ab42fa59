"""Spark session settings and the shared work folder for job state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "gridlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the library relies on.

    UTC session time (event times are UTC), AQE for runtime re-planning and
    skew handling, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Pin the settings every job needs on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Uses ``spark.checkpoint.dir`` of the session. Where it is unset, a local
    session gets a fresh folder of its own; on a cluster, machines would not
    see each other's files, so that is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridlens-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new path below the checkpoint root for one job run; its first write creates it."""
    return f"{checkpoint_root(spark)}/gridlens/{name}-{uuid.uuid4().hex[:12]}"
