"""Session helpers: the shared work folder and a session for the command line.

Jobs that write tables (the daily load, model publishing, the streaming
ingest) write under the folder the cluster names in `spark.checkpoint.dir`,
which is shared storage on a cluster.  Where it is unset, they write under the
session's warehouse, which is shared too.  The library never invents a
machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`, else `checkpoints` in the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    root = root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/curato/{purpose}-{uuid.uuid4().hex[:12]}"


def local_session(app: str = "curato", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A session for running the jobs on one machine."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
