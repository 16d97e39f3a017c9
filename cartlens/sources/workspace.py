"""Where jobs write intermediate and published tables when no path is given.

The folder comes from the session's ``spark.checkpoint.dir`` setting, which
on a cluster names shared storage that every executor can reach. Each run
takes a fresh sub-folder, so concurrent or repeated runs never collide and no
job has to remove earlier output.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; in local mode a private temporary folder when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="cartlens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "cartlens", job, uuid.uuid4().hex)
