"""Fresh working folders on the cluster's shared storage.

Jobs that publish files, or cut a long lineage by writing a table, work in
a new folder under the session's checkpoint directory
(``spark.checkpoint.dir``), which a cluster points at shared storage. Only
a local-mode session without one gets a folder of the local temporary
directory, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from ontime.sources import filesystem


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a local one only in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage the executors can reach"
        )
    root = tempfile.mkdtemp(prefix="ontime-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder ``<checkpoint root>/ontime/<label>-<random>``."""
    path = f"{checkpoint_root(spark).rstrip('/')}/ontime/{label}-{uuid.uuid4().hex[:12]}"
    filesystem.make_dirs(spark, path)
    return path
