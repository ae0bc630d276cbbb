"""Where jobs put the tables and checkpoints they write.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``; every run gets a folder of its own inside it.  Only
a local session without that setting gets a fresh local folder, which is
then registered as its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from telemark.session import checkpoint_root


def shared_root(spark: SparkSession) -> str:
    root = checkpoint_root(spark)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of job ``name``."""
    return f"{shared_root(spark)}/telemark/{name}-{uuid.uuid4().hex[:12]}"
