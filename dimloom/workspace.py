"""Where jobs keep intermediate tables, snapshots and stream progress.

Jobs write only under the shared folder the cluster names in
``spark.checkpoint.dir``; every run takes a fresh sub-folder, so nothing a
caller passed in is ever removed or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: dimloom keeps snapshots, logs and stream "
            "progress under that shared folder"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/dimloom/{name}-{uuid.uuid4().hex[:12]}"


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if it is not already."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{checkpoint_root(spark)}/dimloom/rdd")
