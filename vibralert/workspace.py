"""Where jobs keep the tables they write between steps.

Snapshots, destination tables and stream checkpoints go under the shared
folder the cluster names in ``spark.checkpoint.dir``, never a machine-local
temporary folder, so they survive a lost executor and are visible to all.
Every run takes a fresh sub-folder, so reruns never collide.
"""

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when none is set."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError(
            "set spark.checkpoint.dir (a folder every executor can reach) or pass a work folder"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str, base=None) -> str:
    """A fresh folder for one run of one job, under ``base`` or the shared root."""
    base = (base or shared_root(spark)).rstrip("/")
    return f"{base}/vibralert/{purpose}-{uuid.uuid4().hex}"
