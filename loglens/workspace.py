"""Where jobs keep intermediate and published files when the caller names no folder.

The folder is the shared one the cluster names in ``spark.checkpoint.dir``. Only a
local-mode session without that setting gets a fresh temporary folder, set as its
checkpoint folder; a cluster session without it is refused, because a machine-local
folder is not visible to executors on other hosts.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; also makes it the folder that
    ``DataFrame.checkpoint`` writes to, if none is set yet."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="loglens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A folder name under the shared root that no earlier run used."""
    return f"{shared_root(spark)}/loglens/{label}-{uuid.uuid4().hex[:12]}"
